-- Orders per creation month and status after streaming the fact table. DuckDB statement.
SELECT strftime(order_created_date, '%Y-%m') AS report_period, order_status, CAST(count(*) AS BIGINT) AS orders
FROM f_order GROUP BY report_period, order_status
