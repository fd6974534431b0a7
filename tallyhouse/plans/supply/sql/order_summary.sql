-- uses: customer_table, product_table, order_table, order_item_table
SELECT order_id, customer_id, order_datetime, city AS customer_city,
    count(order_item_id) AS line_count, sum(order_item_total) AS order_total,
    sum(order_item_quantity::DECIMAL(20,0) * product_price) AS list_value
FROM order_table
LEFT JOIN customer_table USING (customer_id)
LEFT JOIN order_item_table USING (order_id)
LEFT JOIN product_table USING (product_card_id)
GROUP BY ALL
