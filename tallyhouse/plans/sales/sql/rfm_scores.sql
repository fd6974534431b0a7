-- uses: order_lines
WITH buyers AS (
    SELECT customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS orders,
        coalesce(sum(revenue), 0) AS revenue
    FROM order_lines JOIN shop_customers USING (customer_id)
    WHERE lower(status) = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () + 1)::INT AS recency,
    (5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () + 1)::INT AS frequency,
    (5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () + 1)::INT AS money
FROM buyers
