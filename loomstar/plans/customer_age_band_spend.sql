-- Spend by customer age band when ordering. DuckDB statement over the warehouse tables.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.product_id, f.craftsman_id, p.product_type, p.product_price,
           f.order_status, f.order_created_date, f.order_completion_date,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days_to_complete,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman m ON f.craftsman_id = m.craftsman_id
), aged AS (
    SELECT d.*, c.customer_birthday AS b,
           year(d.order_created_date) - year(c.customer_birthday)
             - CASE WHEN month(d.order_created_date) < month(c.customer_birthday)
                      OR (month(d.order_created_date) = month(c.customer_birthday)
                          AND day(d.order_created_date) < day(c.customer_birthday)) THEN 1 ELSE 0 END AS age
    FROM detail d JOIN d_customer c ON c.customer_id = d.customer_id)
SELECT CASE WHEN b IS NULL OR b = DATE '1900-01-01' OR age < 0 OR age > 110 THEN 'unknown'
            WHEN age >= 65 THEN '65 and over' WHEN age >= 55 THEN '55-64' WHEN age >= 45 THEN '45-54'
            WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34' ELSE 'under 25' END AS age_band,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(product_price) AS DECIMAL(25, 2)) AS revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM aged GROUP BY age_band
