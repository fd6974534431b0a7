-- uses: staged_rows
SELECT DISTINCT ON (order_item_id) *
FROM (
    SELECT order_item_id, order_id, order_item_cardprod_id AS product_card_id, order_item_quantity,
        order_item_product_price AS order_item_price, order_item_total, order_item_discount,
        order_item_discount_rate, order_item_profit_ratio, sales
    FROM staged_rows
    WHERE order_item_id IS NOT NULL
)
ORDER BY order_item_id, COLUMNS(*) DESC NULLS LAST
