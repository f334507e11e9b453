-- Cohort retention by first-order month. DuckDB statement over the warehouse tables.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.product_id, f.craftsman_id, p.product_type, p.product_price,
           f.order_status, f.order_created_date, f.order_completion_date,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days_to_complete,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman m ON f.craftsman_id = m.craftsman_id
), active AS (SELECT DISTINCT customer_id, report_period FROM detail),
cohorts AS (SELECT customer_id, min(report_period) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort,
       CAST((CAST(left(a.report_period, 4) AS INTEGER) * 12 + CAST(right(a.report_period, 2) AS INTEGER))
          - (CAST(left(c.cohort, 4) AS INTEGER) * 12 + CAST(right(c.cohort, 2) AS INTEGER)) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, months_since
