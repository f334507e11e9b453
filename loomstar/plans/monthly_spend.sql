-- Spend, fee, orders and mean price per customer and month. DuckDB statement over the warehouse tables.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.product_id, f.craftsman_id, p.product_type, p.product_price,
           f.order_status, f.order_created_date, f.order_completion_date,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days_to_complete,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman m ON f.craftsman_id = m.craftsman_id
)
SELECT customer_id, report_period,
       CAST(sum(product_price) AS DECIMAL(15, 2)) AS customer_money,
       CAST(round(sum(product_price) * 0.1, 0) AS BIGINT) AS platform_money,
       CAST(count(*) AS BIGINT) AS count_order,
       CAST(CAST((2 * CAST(sum(product_price) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_price_order
FROM detail GROUP BY customer_id, report_period
