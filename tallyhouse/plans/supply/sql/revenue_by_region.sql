-- uses: order_table, order_item_table
SELECT min(order_region) AS order_region, round(sum(order_item_total), 2) AS revenue
FROM order_table JOIN order_item_table USING (order_id)
GROUP BY lower(strip_accents(order_region))
