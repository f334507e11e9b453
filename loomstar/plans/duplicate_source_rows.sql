-- Exact repeats per raw order export. DuckDB statement.
SELECT 'src1_wide' AS table_name, CAST(count(*) AS BIGINT) AS all_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM src1_wide)) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src1_wide)) AS BIGINT) AS repeated_rows FROM src1_wide
UNION ALL
SELECT 'src2_orders_customers', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM src2_orders_customers)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src2_orders_customers)) FROM src2_orders_customers
UNION ALL
SELECT 'src3_orders', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM src3_orders)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src3_orders)) FROM src3_orders
UNION ALL
SELECT 'ext_products_orders', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM ext_products_orders)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ext_products_orders)) FROM ext_products_orders
