-- Order rows the conforming joins drop. DuckDB statement over the shop exports.
SELECT 'shop2' AS source, o.order_id, 'missing catalogue entry' AS reason FROM src2_orders_customers o
WHERE NOT EXISTS (SELECT 1 FROM src2_masters_products c WHERE c.product_id = o.product_id AND c.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'shop3', o.order_id, 'missing craftsman' FROM src3_orders o
WHERE NOT EXISTS (SELECT 1 FROM src3_craftsmen m WHERE m.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'shop3', o.order_id, 'missing customer' FROM src3_orders o
WHERE NOT EXISTS (SELECT 1 FROM src3_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'acquired', o.order_id, 'missing customer' FROM ext_products_orders o
WHERE NOT EXISTS (SELECT 1 FROM ext_customers c WHERE c.customer_id = o.customer_id)
