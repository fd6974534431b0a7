-- uses: priced_items
SELECT category, sum(revenue) AS total_revenue,
    sum(quantity::DECIMAL(20,0) * unit_price - discount * 0.01)::DECIMAL(38,6) AS revenue_as_written
FROM priced_items
GROUP BY ALL
