-- Per-customer lifetime figures. DuckDB statement over the warehouse tables.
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
SELECT customer_id, min(report_period) AS first_period, max(report_period) AS last_period,
       CAST(count(DISTINCT report_period) AS BIGINT) AS active_months,
       CAST(sum(product_price) AS DECIMAL(25, 2)) AS total_money,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE order_status = 'done') AS BIGINT) AS done_orders,
       (count(*) FILTER (WHERE order_status = 'done') / count(*))::DOUBLE AS done_share
FROM detail GROUP BY customer_id
