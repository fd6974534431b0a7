-- uses: order_lines
WITH spent AS (
    SELECT customer_id, coalesce(sum(revenue) FILTER (lower(status) = 'completed'), 0) AS revenue
    FROM shop_customers LEFT JOIN order_lines USING (customer_id)
    GROUP BY ALL
)
SELECT *, rank() OVER best_first AS revenue_rank, sum(revenue) OVER best_first AS cumulative_revenue,
    cumulative_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE * 100 AS cumulative_percent
FROM spent
WINDOW best_first AS (ORDER BY revenue DESC)
