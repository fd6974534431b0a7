-- uses: order_lines
WITH categories AS (
    SELECT category, (sum(revenue) * 1000000)::HUGEINT AS revenue
    FROM order_lines
    WHERE year(order_date) = 2025
    GROUP BY ALL
)
SELECT category,
    round(100000 * revenue // nullif(sum(revenue) OVER (), 0) * 0.001, 2) AS category_share_of_revenue
FROM categories
