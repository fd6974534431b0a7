SELECT customer_id, customer_name,
    (SELECT count(*) FROM shop_orders WHERE customer_id = shop_customers.customer_id) AS total_orders
FROM shop_customers
