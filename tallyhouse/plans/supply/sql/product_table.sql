-- uses: tracked_products
SELECT * EXCLUDE source_item_id FROM tracked_products
