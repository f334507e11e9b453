-- Completion-time statistics per category. DuckDB statement over the warehouse tables.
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
SELECT product_type, CAST(count(*) AS BIGINT) AS completed,
       CAST(round(quantile_cont(days_to_complete, 0.5), 1) AS DECIMAL(10, 1)) AS median_days,
       CAST(round(quantile_cont(days_to_complete, 0.9), 1) AS DECIMAL(10, 1)) AS p90_days,
       avg(days_to_complete)::DOUBLE AS mean_days
FROM detail WHERE order_status = 'done' AND days_to_complete >= 0 GROUP BY product_type
