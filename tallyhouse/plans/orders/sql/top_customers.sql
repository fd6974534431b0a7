-- uses: complete_orders
SELECT customer_name, sum(amount) AS amount FROM complete_orders GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 5
