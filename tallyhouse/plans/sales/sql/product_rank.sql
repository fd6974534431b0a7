-- uses: priced_items
WITH names AS (SELECT category, product_name, sum(revenue) AS revenue FROM priced_items GROUP BY ALL)
SELECT category, product_name, round(revenue, 2) AS total_revenue,
    rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS revenue_rank
FROM names
