WITH orphans(reference_name, key_value) AS (
    SELECT 'shop_orders.customer_id', customer_id
        FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'shop_order_items.order_id', order_id
        FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'shop_order_items.product_id', product_id
        FROM shop_order_items ANTI JOIN shop_products USING (product_id)
    UNION ALL SELECT 'routes.shipment_id', shipment_id
        FROM routes ANTI JOIN shipments USING (shipment_id)
    UNION ALL SELECT 'shipments.vehicle_id', vehicle_id
        FROM shipments ANTI JOIN vehicles USING (vehicle_id)
    UNION ALL SELECT 'shipments.driver_id', driver_id
        FROM shipments ANTI JOIN drivers USING (driver_id)
    UNION ALL SELECT 'shipments.warehouse_id', warehouse_id
        FROM shipments ANTI JOIN warehouses USING (warehouse_id)
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
