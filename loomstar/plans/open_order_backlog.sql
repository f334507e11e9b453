-- Open orders by status and age band on 2027-01-05. DuckDB statement over the warehouse tables.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.product_id, f.craftsman_id, p.product_type, p.product_price,
           f.order_status, f.order_created_date, f.order_completion_date,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days_to_complete,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman m ON f.craftsman_id = m.craftsman_id
), aged AS (SELECT order_status, product_price, DATE '2027-01-05' - order_created_date AS age FROM detail
              WHERE order_status IN ('created', 'in progress', 'delivery'))
SELECT order_status,
       CASE WHEN age >= 366 THEN '366+' WHEN age >= 91 THEN '91-365' WHEN age >= 31 THEN '31-90'
            WHEN age >= 8 THEN '8-30' ELSE '0-7' END AS age_band,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(product_price) AS DECIMAL(25, 2)) AS open_value
FROM aged GROUP BY order_status, age_band
