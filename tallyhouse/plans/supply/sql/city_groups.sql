-- uses: order_table
SELECT min(order_city) AS order_city, count(DISTINCT order_city) AS spellings, count(*) AS orders,
    count(DISTINCT customer_id) AS customers
FROM order_table
WHERE order_city IS NOT NULL
GROUP BY lower(strip_accents(order_city))
