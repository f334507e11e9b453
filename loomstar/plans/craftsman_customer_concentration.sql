-- Dependence of each craftsman on one buyer. DuckDB statement over the warehouse tables.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.product_id, f.craftsman_id, p.product_type, p.product_price,
           f.order_status, f.order_created_date, f.order_completion_date,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days_to_complete,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman m ON f.craftsman_id = m.craftsman_id
), pairs AS (SELECT craftsman_id, customer_id, count(*) AS n FROM detail GROUP BY craftsman_id, customer_id),
top AS (SELECT craftsman_id, customer_id, n FROM pairs
        QUALIFY row_number() OVER (PARTITION BY craftsman_id ORDER BY n DESC, customer_id) = 1),
totals AS (SELECT craftsman_id, sum(n) AS orders, count(*) AS customers FROM pairs GROUP BY craftsman_id)
SELECT t.craftsman_id, CAST(t.orders AS BIGINT) AS orders, CAST(t.customers AS BIGINT) AS customers,
       p.customer_id AS top_customer_id, (p.n / t.orders)::DOUBLE AS top_customer_share
FROM totals t JOIN top p USING (craftsman_id)
