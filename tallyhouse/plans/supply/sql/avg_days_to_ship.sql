-- uses: order_table
SELECT round(1000 * sum(days) // count(days) * 0.001, 2)::DECIMAL(18,2) AS avg_days_to_ship
FROM (SELECT ship_datetime::DATE - order_datetime::DATE AS days FROM order_table)
