-- uses: customer_table, product_table, avg_days_to_ship, on_time_split, revenue_by_region
SELECT metric, value::DECIMAL(38,2) AS value
FROM (
    SELECT 'raw_rows' AS metric, count(*) AS value FROM staged_rows
    UNION ALL SELECT 'refused_rows', count(DISTINCT line) FROM extract_cells WHERE refused
    UNION ALL SELECT 'customers', count(*) FROM customer_table
    UNION ALL SELECT 'products', count(*) FROM product_table
    UNION ALL SELECT 'orders', count(*) FROM order_table
    UNION ALL SELECT 'order_items', count(*) FROM order_item_table
    UNION ALL SELECT 'orders_without_customer', count(customer_id)
        FROM order_table ANTI JOIN customer_table USING (customer_id)
    UNION ALL SELECT 'items_without_order', count(order_id)
        FROM order_item_table ANTI JOIN order_table USING (order_id)
    UNION ALL SELECT 'items_without_product', count(product_card_id)
        FROM order_item_table ANTI JOIN product_table USING (product_card_id)
    UNION ALL SELECT 'avg_days_to_ship', avg_days_to_ship FROM avg_days_to_ship
    UNION ALL SELECT 'on_time_orders', coalesce(max(cnt), 0) FROM on_time_split WHERE status = 'On-Time'
    UNION ALL SELECT 'delayed_orders', coalesce(max(cnt), 0) FROM on_time_split WHERE status = 'Delayed'
    UNION ALL SELECT 'revenue', sum(revenue) FROM revenue_by_region
)
