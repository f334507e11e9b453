-- Twenty craftsmen with most revenue from finished orders. DuckDB statement over the warehouse tables.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.product_id, f.craftsman_id, p.product_type, p.product_price,
           f.order_status, f.order_created_date, f.order_completion_date,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days_to_complete,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman m ON f.craftsman_id = m.craftsman_id
), revenue AS (SELECT craftsman_id, CAST(sum(product_price) AS DECIMAL(25, 2)) AS revenue, CAST(count(*) AS BIGINT) AS orders
                 FROM detail WHERE order_status = 'done' GROUP BY craftsman_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, r.craftsman_id) AS INTEGER) AS ranking,
       r.craftsman_id, m.craftsman_name, revenue, orders
FROM revenue r LEFT JOIN d_craftsman m ON m.craftsman_id = r.craftsman_id
QUALIFY ranking <= 20
