-- Repeated ids and business keys in the warehouse tables. DuckDB statement.
SELECT 'd_craftsman' AS table_name, 'id' AS key_kind, CAST(craftsman_id AS VARCHAR) AS key_text, CAST(count(*) AS BIGINT) AS occurrences FROM d_craftsman GROUP BY craftsman_id HAVING count(*) > 1
UNION ALL
SELECT 'd_craftsman', 'business', coalesce(CAST(craftsman_name AS VARCHAR), '') || ' | ' || coalesce(CAST(craftsman_email AS VARCHAR), ''), CAST(count(*) AS BIGINT) FROM d_craftsman GROUP BY craftsman_name, craftsman_email HAVING count(*) > 1
UNION ALL
SELECT 'd_product' AS table_name, 'id' AS key_kind, CAST(product_id AS VARCHAR) AS key_text, CAST(count(*) AS BIGINT) AS occurrences FROM d_product GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'd_product', 'business', coalesce(CAST(product_name AS VARCHAR), '') || ' | ' || coalesce(CAST(product_description AS VARCHAR), '') || ' | ' || coalesce(printf('%.2f', product_price), ''), CAST(count(*) AS BIGINT) FROM d_product GROUP BY product_name, product_description, product_price HAVING count(*) > 1
UNION ALL
SELECT 'd_customer' AS table_name, 'id' AS key_kind, CAST(customer_id AS VARCHAR) AS key_text, CAST(count(*) AS BIGINT) AS occurrences FROM d_customer GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'd_customer', 'business', coalesce(CAST(customer_name AS VARCHAR), '') || ' | ' || coalesce(CAST(customer_email AS VARCHAR), ''), CAST(count(*) AS BIGINT) FROM d_customer GROUP BY customer_name, customer_email HAVING count(*) > 1
UNION ALL
SELECT 'f_order' AS table_name, 'id' AS key_kind, CAST(order_id AS VARCHAR) AS key_text, CAST(count(*) AS BIGINT) AS occurrences FROM f_order GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'f_order', 'business', coalesce(CAST(product_id AS VARCHAR), '') || ' | ' || coalesce(CAST(craftsman_id AS VARCHAR), '') || ' | ' || coalesce(CAST(customer_id AS VARCHAR), '') || ' | ' || coalesce(strftime(order_created_date, '%Y-%m-%d'), ''), CAST(count(*) AS BIGINT) FROM f_order GROUP BY product_id, craftsman_id, customer_id, order_created_date HAVING count(*) > 1
