-- uses: category_spend, monthly_sales, top_customers, spender_segments
SELECT 'cleaned_orders' AS report, 'rows' AS label, count(*)::DECIMAL(38,2) AS value FROM complete_orders
UNION ALL SELECT 'total_spending_per_category', * FROM category_spend
UNION ALL SELECT 'monthly_sales_trend', * FROM monthly_sales
UNION ALL SELECT 'top_5_customers', * FROM top_customers
UNION ALL SELECT 'segments', segment, row_count FROM spender_segments
