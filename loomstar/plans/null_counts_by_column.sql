-- NULL counts per shop and required column. DuckDB statement over the shop exports.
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
)
SELECT * FROM (
    SELECT 'shop1' AS source, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'order_created_date' AS column_name, CAST(count(*) FILTER (WHERE order_created_date IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'order_status' AS column_name, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'craftsman_id' AS column_name, CAST(count(*) FILTER (WHERE craftsman_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'craftsman_name' AS column_name, CAST(count(*) FILTER (WHERE craftsman_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'craftsman_address' AS column_name, CAST(count(*) FILTER (WHERE craftsman_address IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'craftsman_birthday' AS column_name, CAST(count(*) FILTER (WHERE craftsman_birthday IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'craftsman_email' AS column_name, CAST(count(*) FILTER (WHERE craftsman_email IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'product_description' AS column_name, CAST(count(*) FILTER (WHERE product_description IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'product_type' AS column_name, CAST(count(*) FILTER (WHERE product_type IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'product_price' AS column_name, CAST(count(*) FILTER (WHERE product_price IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'customer_name' AS column_name, CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'customer_address' AS column_name, CAST(count(*) FILTER (WHERE customer_address IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'customer_birthday' AS column_name, CAST(count(*) FILTER (WHERE customer_birthday IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop1' AS source, 'customer_email' AS column_name, CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop1)
    UNION ALL
    SELECT 'shop2' AS source, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'order_created_date' AS column_name, CAST(count(*) FILTER (WHERE order_created_date IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'order_status' AS column_name, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'craftsman_id' AS column_name, CAST(count(*) FILTER (WHERE craftsman_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'craftsman_name' AS column_name, CAST(count(*) FILTER (WHERE craftsman_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'craftsman_address' AS column_name, CAST(count(*) FILTER (WHERE craftsman_address IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'craftsman_birthday' AS column_name, CAST(count(*) FILTER (WHERE craftsman_birthday IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'craftsman_email' AS column_name, CAST(count(*) FILTER (WHERE craftsman_email IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'product_description' AS column_name, CAST(count(*) FILTER (WHERE product_description IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'product_type' AS column_name, CAST(count(*) FILTER (WHERE product_type IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'product_price' AS column_name, CAST(count(*) FILTER (WHERE product_price IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'customer_name' AS column_name, CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'customer_address' AS column_name, CAST(count(*) FILTER (WHERE customer_address IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'customer_birthday' AS column_name, CAST(count(*) FILTER (WHERE customer_birthday IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop2' AS source, 'customer_email' AS column_name, CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop2)
    UNION ALL
    SELECT 'shop3' AS source, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'order_created_date' AS column_name, CAST(count(*) FILTER (WHERE order_created_date IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'order_status' AS column_name, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'craftsman_id' AS column_name, CAST(count(*) FILTER (WHERE craftsman_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'craftsman_name' AS column_name, CAST(count(*) FILTER (WHERE craftsman_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'craftsman_address' AS column_name, CAST(count(*) FILTER (WHERE craftsman_address IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'craftsman_birthday' AS column_name, CAST(count(*) FILTER (WHERE craftsman_birthday IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'craftsman_email' AS column_name, CAST(count(*) FILTER (WHERE craftsman_email IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'product_description' AS column_name, CAST(count(*) FILTER (WHERE product_description IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'product_type' AS column_name, CAST(count(*) FILTER (WHERE product_type IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'product_price' AS column_name, CAST(count(*) FILTER (WHERE product_price IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'customer_name' AS column_name, CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'customer_address' AS column_name, CAST(count(*) FILTER (WHERE customer_address IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'customer_birthday' AS column_name, CAST(count(*) FILTER (WHERE customer_birthday IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'shop3' AS source, 'customer_email' AS column_name, CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM shop3)
    UNION ALL
    SELECT 'acquired' AS source, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'order_created_date' AS column_name, CAST(count(*) FILTER (WHERE order_created_date IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'order_status' AS column_name, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'craftsman_id' AS column_name, CAST(count(*) FILTER (WHERE craftsman_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'craftsman_name' AS column_name, CAST(count(*) FILTER (WHERE craftsman_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'craftsman_address' AS column_name, CAST(count(*) FILTER (WHERE craftsman_address IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'craftsman_birthday' AS column_name, CAST(count(*) FILTER (WHERE craftsman_birthday IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'craftsman_email' AS column_name, CAST(count(*) FILTER (WHERE craftsman_email IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'product_description' AS column_name, CAST(count(*) FILTER (WHERE product_description IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'product_type' AS column_name, CAST(count(*) FILTER (WHERE product_type IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'product_price' AS column_name, CAST(count(*) FILTER (WHERE product_price IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'customer_name' AS column_name, CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'customer_address' AS column_name, CAST(count(*) FILTER (WHERE customer_address IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'customer_birthday' AS column_name, CAST(count(*) FILTER (WHERE customer_birthday IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
    UNION ALL
    SELECT 'acquired' AS source, 'customer_email' AS column_name, CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM (SELECT DISTINCT * FROM acquired)
)
