-- uses: customer_order_count
SELECT * RENAME (total_orders AS order_count) FROM customer_order_count WHERE total_orders >= 2
