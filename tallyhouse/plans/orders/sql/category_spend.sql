-- uses: complete_orders
SELECT product_category, sum(amount) AS amount FROM complete_orders GROUP BY ALL
