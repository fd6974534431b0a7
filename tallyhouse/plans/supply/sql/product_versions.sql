-- uses: timed_rows
SELECT order_item_id AS source_item_id, product_card_id, product_name, product_category_id,
    category_id, category_name, product_price, product_status, order_date_read
FROM timed_rows
WHERE product_card_id IS NOT NULL
