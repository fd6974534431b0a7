-- uses: order_table
SELECT order_region, order_country, order_state, count(*) AS orders,
    count(DISTINCT customer_id) AS customers, min(order_datetime) AS first_order,
    max(order_datetime) AS last_order
FROM order_table
GROUP BY ALL
