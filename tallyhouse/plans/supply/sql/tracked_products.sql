-- uses: product_versions
SELECT DISTINCT ON (product_card_id) * EXCLUDE (source_item_id, order_date_read), source_item_id
FROM product_versions
ORDER BY source_item_id DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
