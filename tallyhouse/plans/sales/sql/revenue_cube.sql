-- uses: order_lines
SELECT grouping(order_month, category, country)::INT AS rolled_up, order_month, category, country,
    sum(revenue) AS revenue, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers
FROM (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM order_lines)
LEFT JOIN shop_customers USING (customer_id)
GROUP BY CUBE (order_month, category, country)
HAVING count(*) > 0
