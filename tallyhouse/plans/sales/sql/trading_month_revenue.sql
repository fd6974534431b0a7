-- uses: order_lines
SELECT monthname(order_date) AS month_name, coalesce(sum(revenue), 0) AS total_revenue
FROM order_lines
WHERE year(order_date) = 2025
GROUP BY ALL
