-- Customer report per customer and month, as a DuckDB statement over the
-- warehouse tables. Means use exact integer cents, rounded half away from zero.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, p.product_type, p.product_price,
           f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days_to_complete,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman m ON f.craftsman_id = m.craftsman_id
),
measures AS (
    SELECT customer_id, report_period,
           CAST(sum(product_price) AS DECIMAL(38, 2)) AS money,
           count(*) AS cnt,
           quantile_cont(days_to_complete, 0.5) AS med,
           count(*) FILTER (WHERE order_status = 'created') AS c1,
           count(*) FILTER (WHERE order_status = 'in progress') AS c2,
           count(*) FILTER (WHERE order_status = 'delivery') AS c3,
           count(*) FILTER (WHERE order_status = 'done') AS c4,
           count(*) FILTER (WHERE order_status = 'not done') AS c5
    FROM detail GROUP BY customer_id, report_period
),
type_counts AS (
    SELECT customer_id, report_period, product_type, count(*) AS n
    FROM detail WHERE product_type IS NOT NULL
    GROUP BY customer_id, report_period, product_type
),
top_type AS (
    SELECT customer_id, report_period, product_type FROM type_counts
    QUALIFY row_number() OVER (PARTITION BY customer_id, report_period
                               ORDER BY n DESC, product_type) = 1
),
craftsman_counts AS (
    SELECT customer_id, craftsman_id, count(*) AS n FROM detail GROUP BY customer_id, craftsman_id
),
top_craftsman AS (
    SELECT customer_id, craftsman_id FROM craftsman_counts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, craftsman_id) = 1
)
SELECT c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
       CAST(m.money AS DECIMAL(15, 2)) AS customer_money,
       CAST(round(m.money * 0.1, 0) AS BIGINT) AS platform_money,
       CAST(m.cnt AS BIGINT) AS count_order,
       CAST(CAST((2 * CAST(m.money * 100 AS HUGEINT) + m.cnt) // (2 * m.cnt) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(10, 2)) AS avg_price_order,
       CAST(round(m.med, 1) AS DECIMAL(10, 1)) AS median_time_order_completed,
       t.product_type AS top_product_type,
       k.craftsman_id AS top_craftsman_id,
       CAST(m.c1 AS BIGINT) AS count_order_created,
       CAST(m.c2 AS BIGINT) AS count_order_in_progress,
       CAST(m.c3 AS BIGINT) AS count_order_delivery,
       CAST(m.c4 AS BIGINT) AS count_order_done,
       CAST(m.c5 AS BIGINT) AS count_order_not_done,
       m.report_period
FROM measures m
JOIN d_customer c ON c.customer_id = m.customer_id
LEFT JOIN top_type t ON t.customer_id = m.customer_id AND t.report_period = m.report_period
LEFT JOIN top_craftsman k ON k.customer_id = m.customer_id
