-- The report per craftsman and month. DuckDB statement over the warehouse tables.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.product_id, f.craftsman_id, p.product_type, p.product_price,
           f.order_status, f.order_created_date, f.order_completion_date,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days_to_complete,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman m ON f.craftsman_id = m.craftsman_id
), measures AS (
    SELECT craftsman_id, report_period, sum(product_price) AS money, count(*) AS cnt,
           quantile_cont(days_to_complete, 0.5) AS med,
           count(*) FILTER (WHERE order_status = 'done') AS d1,
           count(*) FILTER (WHERE order_status = 'not done') AS d2
    FROM detail GROUP BY craftsman_id, report_period),
types AS (SELECT craftsman_id, report_period, product_type, count(*) AS n FROM detail
          WHERE product_type IS NOT NULL GROUP BY ALL),
top_type AS (SELECT * FROM types QUALIFY row_number() OVER (PARTITION BY craftsman_id, report_period
             ORDER BY n DESC, product_type) = 1),
buyers AS (SELECT craftsman_id, customer_id, count(*) AS n FROM detail GROUP BY ALL),
top_buyer AS (SELECT * FROM buyers QUALIFY row_number() OVER (PARTITION BY craftsman_id ORDER BY n DESC, customer_id) = 1)
SELECT m.craftsman_id, m.report_period, CAST(money AS DECIMAL(15, 2)) AS craftsman_money,
       CAST(round(money * 0.1, 0) AS BIGINT) AS platform_money, CAST(cnt AS BIGINT) AS count_order,
       CAST(round(med, 1) AS DECIMAL(10, 1)) AS median_days,
       CAST(d1 AS BIGINT) AS count_order_done, CAST(d2 AS BIGINT) AS count_order_not_done,
       t.product_type AS top_product_type, b.customer_id AS top_customer_id
FROM measures m
LEFT JOIN top_type t ON t.craftsman_id = m.craftsman_id AND t.report_period = m.report_period
LEFT JOIN top_buyer b ON b.craftsman_id = m.craftsman_id
