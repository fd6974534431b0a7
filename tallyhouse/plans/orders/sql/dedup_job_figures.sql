-- uses: top_orders
SELECT 'processed_orders' AS report, 'rows' AS label, count(*)::DECIMAL(38,2) AS value FROM distinct_orders
UNION ALL SELECT 'total_spend', 'rows', count(*) FROM distinct_orders
UNION ALL SELECT 'total_spend', 'customers', count(DISTINCT customer_name) FROM distinct_orders
UNION ALL SELECT 'monthly_sales', strftime(order_date, '%Y-%m'), sum(amount) FROM distinct_orders GROUP BY 2
UNION ALL SELECT 'top_10', (row_number() OVER (ORDER BY amount DESC))::TEXT, amount FROM top_orders
