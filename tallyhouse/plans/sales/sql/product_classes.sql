-- uses: priced_items
WITH earning AS (
    SELECT product_id, sum(revenue) AS revenue FROM priced_items GROUP BY ALL HAVING sum(revenue) > 0
), placed AS (
    SELECT product_id, sum(revenue) OVER () AS total,
        sum(revenue) OVER (ORDER BY revenue DESC) - sum(revenue) OVER (PARTITION BY revenue) AS ahead
    FROM earning
)
SELECT product_id, product_name, category,
    CASE
        WHEN ahead IS NULL THEN 'D'
        WHEN 100 * ahead < 80 * total THEN 'A'
        WHEN 100 * ahead < 95 * total THEN 'B'
        ELSE 'C'
    END AS class
FROM shop_products LEFT JOIN placed USING (product_id)
