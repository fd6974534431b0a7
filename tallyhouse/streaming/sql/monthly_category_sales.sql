-- uses: complete_orders
SELECT strftime(order_date, '%Y-%m') AS order_month, product_category, count(*) AS orders,
    sum(amount) AS amount
FROM complete_orders
GROUP BY ALL
