-- Share of returning buyers per month. DuckDB statement over the warehouse tables.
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
first AS (SELECT customer_id, min(report_period) AS f FROM active GROUP BY customer_id)
SELECT report_period, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE report_period > f) AS BIGINT) AS returning_customers,
       (count(*) FILTER (WHERE report_period > f) / count(*))::DOUBLE AS returning_share
FROM active JOIN first USING (customer_id) GROUP BY report_period
