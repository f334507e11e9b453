-- Fact rows whose dates contradict their status or each other. DuckDB statement.
SELECT order_id, 'completed before created' AS anomaly, order_status, order_created_date, order_completion_date
FROM f_order WHERE order_completion_date < order_created_date
UNION ALL
SELECT order_id, 'done without completion date', order_status, order_created_date, order_completion_date
FROM f_order WHERE order_status = 'done' AND order_completion_date IS NULL
UNION ALL
SELECT order_id, 'completion date while unfinished', order_status, order_created_date, order_completion_date
FROM f_order WHERE (order_status IS NULL OR order_status <> 'done') AND order_completion_date IS NOT NULL
