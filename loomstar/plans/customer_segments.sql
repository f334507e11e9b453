-- Customers scored by recency, frequency and spend. DuckDB statement over the warehouse tables.
WITH customers AS (
    SELECT f.customer_id, max(f.order_created_date) AS last_order_date, CAST(count(*) AS BIGINT) AS orders,
           CAST(sum(p.product_price) AS DECIMAL(25, 2)) AS total_money
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman m ON f.craftsman_id = m.craftsman_id
    GROUP BY f.customer_id
)
SELECT customers.*,
       CAST((5 * count(*) OVER (ORDER BY last_order_date) + n - 1) // n AS INTEGER) AS recency_score,
       CAST((5 * count(*) OVER (ORDER BY orders) + n - 1) // n AS INTEGER) AS frequency_score,
       CAST((5 * count(*) OVER (ORDER BY total_money) + n - 1) // n AS INTEGER) AS money_score
FROM customers, (SELECT count(*) AS n FROM customers)
