-- uses: trading_month_revenue
SELECT month_name, coalesce(total_revenue, 0) AS total_revenue
FROM (SELECT monthname(make_date(2025, range, 1)) AS month_name FROM range(1, 13))
LEFT JOIN trading_month_revenue USING (month_name)
