-- uses: order_lines
SELECT order_id, product_name, status, round(sum(revenue), 2) AS avg_product_value
FROM order_lines
WHERE lower(status) = 'completed'
GROUP BY ALL
