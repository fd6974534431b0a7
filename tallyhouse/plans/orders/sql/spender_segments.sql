-- uses: complete_orders
WITH amounts AS (
    SELECT amount, true AS is_order FROM complete_orders
    UNION ALL
    SELECT sum(amount), false FROM complete_orders GROUP BY customer_name
), banded AS (
    SELECT *, if(amount > 2000, 'High', if(amount > 500, 'Mid', 'Low')) || ' Spenders' AS segment
    FROM amounts
), counts AS (
    SELECT segment, count(*) FILTER (is_order) AS row_count,
        count(*) FILTER (NOT is_order) AS customer_count
    FROM (SELECT unnest(['High Spenders', 'Mid Spenders', 'Low Spenders']) AS segment)
    LEFT JOIN banded USING (segment)
    GROUP BY ALL
)
SELECT segment, row_count,
    round(10000 * row_count // nullif(sum(row_count) OVER (), 0) * 0.01, 1)::DECIMAL(4,1) AS pct,
    customer_count
FROM counts
