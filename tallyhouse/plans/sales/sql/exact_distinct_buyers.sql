-- uses: order_lines
SELECT category, strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT customer_id) AS buyers
FROM order_lines
WHERE category IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY CUBE (category, order_month)
HAVING count(*) > 0
