-- uses: order_lines
WITH sold AS (
    SELECT category, date_trunc('month', order_date) AS month, revenue
    FROM order_lines
    WHERE order_date IS NOT NULL
), calendar AS (
    SELECT category,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM sold)) AS month
    FROM (SELECT DISTINCT category FROM sold)
), months AS (
    SELECT category, month, coalesce(sum(revenue), 0) AS revenue
    FROM (FROM sold UNION ALL BY NAME FROM calendar)
    GROUP BY ALL
), compared AS (
    SELECT *, (revenue * 1000000)::HUGEINT AS now,
        nullif(lag(now, 1) OVER history, 0) AS month_before,
        nullif(lag(now, 12) OVER history, 0) AS year_before
    FROM months
    WINDOW history AS (PARTITION BY category ORDER BY month)
)
SELECT category, strftime(month, '%Y-%m') AS order_month, revenue,
    sum(revenue) OVER (PARTITION BY category, year(month) ORDER BY month) AS year_to_date,
    round(100000 * (now - month_before) // month_before * 0.001, 2) AS month_growth,
    round(100000 * (now - year_before) // year_before * 0.001, 2) AS year_growth
FROM compared
