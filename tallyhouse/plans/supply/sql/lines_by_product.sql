-- uses: order_item_table
SELECT product_card_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
    sum(order_item_quantity)::BIGINT AS units
FROM order_item_table
GROUP BY ALL
