-- Marketplace totals per month. DuckDB statement over the warehouse tables.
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
SELECT report_period, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(product_price) AS DECIMAL(25, 2)) AS gross,
       CAST(round(sum(product_price) * 0.1, 0) AS BIGINT) AS platform_fee,
       CAST(coalesce(sum(product_price) FILTER (WHERE order_status = 'done'), 0) AS DECIMAL(25, 2)) AS done_gross,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM detail GROUP BY report_period
