-- Known and new customers and craftsmen of the acquired shop. DuckDB statement over the shop exports.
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
), rows AS (
    SELECT DISTINCT * FROM acquired WHERE order_id IS NOT NULL AND order_created_date IS NOT NULL AND order_status IS NOT NULL AND craftsman_id IS NOT NULL AND craftsman_name IS NOT NULL AND craftsman_address IS NOT NULL AND craftsman_birthday IS NOT NULL AND craftsman_email IS NOT NULL AND product_id IS NOT NULL AND product_name IS NOT NULL AND product_description IS NOT NULL AND product_type IS NOT NULL AND product_price IS NOT NULL AND customer_id IS NOT NULL AND customer_name IS NOT NULL AND customer_address IS NOT NULL AND customer_birthday IS NOT NULL AND customer_email IS NOT NULL
),
c AS (
    SELECT r.customer_name, r.customer_email,
           CASE WHEN EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_name = r.customer_name
                             AND d.customer_email = r.customer_email) THEN 'existing' ELSE 'new' END AS status
    FROM rows r
),
m AS (
    SELECT r.craftsman_name, r.craftsman_email,
           CASE WHEN EXISTS (SELECT 1 FROM d_craftsman d WHERE d.craftsman_name = r.craftsman_name
                             AND d.craftsman_email = r.craftsman_email) THEN 'existing' ELSE 'new' END AS status
    FROM rows r
)
SELECT 'customer' AS entity, status, CAST(count(DISTINCT (customer_name, customer_email)) AS BIGINT) AS members,
       CAST(count(*) AS BIGINT) AS orders FROM c GROUP BY status
UNION ALL
SELECT 'craftsman', status, CAST(count(DISTINCT (craftsman_name, craftsman_email)) AS BIGINT),
       CAST(count(*) AS BIGINT) FROM m GROUP BY status
