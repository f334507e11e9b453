-- Shop 3 conformed. DuckDB statement over the shop exports.
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, m.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email, o.product_id, o.product_name, o.product_description, o.product_type, o.product_price, c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
FROM src3_orders o
JOIN src3_craftsmen m ON o.craftsman_id = m.craftsman_id
JOIN src3_customers c ON o.customer_id = c.customer_id
