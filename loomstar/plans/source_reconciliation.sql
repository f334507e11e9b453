-- Rows received, joined and distinct per shop. DuckDB statement over the shop exports.
WITH shop1 AS (
    SELECT order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id, customer_name, customer_address, customer_birthday, customer_email FROM src1_wide
),
shop2 AS (
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email, c.product_id, c.product_name, c.product_description, c.product_type, c.product_price, o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
    FROM src2_orders_customers o
    JOIN src2_masters_products c ON o.product_id = c.product_id AND o.craftsman_id = c.craftsman_id
),
shop3 AS (
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, m.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email, o.product_id, o.product_name, o.product_description, o.product_type, o.product_price, c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM src3_orders o
    JOIN src3_craftsmen m ON o.craftsman_id = m.craftsman_id
    JOIN src3_customers c ON o.customer_id = c.customer_id
),
acquired AS (
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email, o.product_id, o.product_name, o.product_description, o.product_type, o.product_price, c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM ext_products_orders o
    JOIN ext_customers c ON o.customer_id = c.customer_id
),
u AS (
    SELECT * FROM shop1 UNION SELECT * FROM shop2 UNION SELECT * FROM shop3 UNION SELECT * FROM acquired
), per_shop AS (
    SELECT 'shop1' AS source, (SELECT count(*) FROM src1_wide) AS order_rows,
           (SELECT count(*) FROM shop1) AS joined_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop1)) AS distinct_rows
    UNION ALL
    SELECT 'shop2', (SELECT count(*) FROM src2_orders_customers), (SELECT count(*) FROM shop2),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM shop2))
    UNION ALL
    SELECT 'shop3', (SELECT count(*) FROM src3_orders), (SELECT count(*) FROM shop3),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM shop3))
    UNION ALL
    SELECT 'acquired', (SELECT count(*) FROM ext_products_orders), (SELECT count(*) FROM acquired),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM acquired))
)
SELECT source, CAST(order_rows AS BIGINT), CAST(joined_rows AS BIGINT), CAST(distinct_rows AS BIGINT) FROM per_shop
UNION ALL
SELECT 'all', CAST(sum(order_rows) AS BIGINT), CAST(sum(joined_rows) AS BIGINT), (SELECT count(*) FROM u) FROM per_shop
