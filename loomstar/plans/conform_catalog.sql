-- Shop 2 conformed. DuckDB statement over the shop exports.
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email, c.product_id, c.product_name, c.product_description, c.product_type, c.product_price, o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
FROM src2_orders_customers o
JOIN src2_masters_products c ON o.product_id = c.product_id AND o.craftsman_id = c.craftsman_id
