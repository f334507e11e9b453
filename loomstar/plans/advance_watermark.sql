-- New watermark and delta size. DuckDB statement over the warehouse tables.
WITH star AS (
    SELECT f.order_id, f.customer_id, f.product_id, f.craftsman_id, p.product_type, p.product_price,
           f.order_status, CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days_to_complete,
           strftime(f.order_created_date, '%Y-%m') AS report_period,
           f.load_dttm AS fl, c.load_dttm AS cl, p.load_dttm AS pl, m.load_dttm AS ml,
           greatest(f.load_dttm, c.load_dttm, p.load_dttm, m.load_dttm) AS last_load_dttm,
           c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman m ON f.craftsman_id = m.craftsman_id
)
SELECT max(last_load_dttm) AS new_watermark, CAST(count(*) AS BIGINT) AS delta_rows
FROM star WHERE last_load_dttm > TIMESTAMPTZ '2026-06-01 00:00:00+00'
