-- Fact rows pointing to missing dimension rows. DuckDB statement.
SELECT order_id, 'product_id' AS column_name, product_id AS missing_id FROM f_order f
WHERE NOT EXISTS (SELECT 1 FROM d_product d WHERE d.product_id = f.product_id)
UNION ALL
SELECT order_id, 'craftsman_id', craftsman_id FROM f_order f
WHERE NOT EXISTS (SELECT 1 FROM d_craftsman d WHERE d.craftsman_id = f.craftsman_id)
UNION ALL
SELECT order_id, 'customer_id', customer_id FROM f_order f
WHERE NOT EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_id = f.customer_id)
