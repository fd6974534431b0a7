-- uses: order_lines
SELECT order_id, round(sum(revenue), 2) AS order_total,
    if(sum(revenue) > 1000, 'High Value Order', 'Normal Order') AS order_flag
FROM order_lines
GROUP BY ALL
