-- uses: priced_items
SELECT product_name, round(sum(revenue), 0) AS total_revenue
FROM priced_items
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, product_name NULLS LAST
LIMIT 3
