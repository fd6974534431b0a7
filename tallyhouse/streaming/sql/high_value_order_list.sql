-- uses: order_lines
SELECT order_id, customer_id, count(*) AS line_count, round(sum(revenue), 2) AS order_total
FROM order_lines
GROUP BY ALL
HAVING sum(revenue) > 1000
