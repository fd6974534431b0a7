-- Order lines whose product exists, with their revenue.
SELECT *, quantity::DECIMAL(20,0) * unit_price * (1 - discount * 0.01) AS revenue
FROM shop_order_items JOIN shop_products USING (product_id)
