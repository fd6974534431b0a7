-- uses: order_table
SELECT if(days_ship_real <= days_ship_scheduled, 'On-Time', 'Delayed') AS status, count(*) AS cnt
FROM order_table
GROUP BY ALL
