-- uses: order_table, order_item_table
WITH judged AS (
    SELECT *, coalesce(days_ship_real <= days_ship_scheduled, false) AS on_time,
        ship_datetime::DATE - order_datetime::DATE AS days,
        (SELECT sum(order_item_total) FROM order_item_table WHERE order_id = o.order_id) AS total
    FROM order_table o
)
SELECT market, shipping_mode, strftime(order_datetime, '%Y-%m') AS order_month, count(*) AS orders,
    round(100000 * count(*) FILTER (on_time) // count(*) * 0.001, 2)::DECIMAL(5,2) AS on_time_percent,
    round(1000 * sum(days) // count(days) * 0.001, 2)::DECIMAL(18,2) AS avg_days_to_ship,
    list(days_ship_real ORDER BY days_ship_real NULLS LAST)[(9 * count(days_ship_real) + 9) // 10]
        AS p90_days_real,
    coalesce(sum(total) FILTER (NOT on_time), 0) AS delayed_revenue
FROM judged
GROUP BY ALL
