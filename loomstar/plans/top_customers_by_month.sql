-- Ten biggest spenders per month. DuckDB statement over the warehouse tables.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.product_id, f.craftsman_id, p.product_type, p.product_price,
           f.order_status, f.order_created_date, f.order_completion_date,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days_to_complete,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman m ON f.craftsman_id = m.craftsman_id
), spend AS (SELECT report_period, customer_id, CAST(sum(product_price) AS DECIMAL(25, 2)) AS customer_money
               FROM detail GROUP BY report_period, customer_id)
SELECT report_period,
       CAST(row_number() OVER (PARTITION BY report_period ORDER BY customer_money DESC, customer_id) AS INTEGER) AS ranking,
       customer_id, customer_money
FROM spend
QUALIFY ranking <= 10
