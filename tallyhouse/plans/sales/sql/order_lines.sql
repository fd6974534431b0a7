-- uses: priced_items
SELECT * FROM priced_items JOIN shop_orders USING (order_id)
