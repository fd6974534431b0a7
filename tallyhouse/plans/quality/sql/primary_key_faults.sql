-- uses: staged_rows
WITH counts(key_name, key_value, row_count, version_count) AS (
    SELECT 'shipments.shipment_id', shipment_id, count(*), count(DISTINCT t) FROM shipments t GROUP BY 2
    UNION ALL
    SELECT 'routes.route_id', route_id, count(*), count(DISTINCT t) FROM routes t GROUP BY 2
    UNION ALL
    SELECT 'routes.shipment_id', shipment_id, count(*), count(DISTINCT t) FROM routes t GROUP BY 2
    UNION ALL
    SELECT 'vehicles.vehicle_id', vehicle_id, count(*), count(DISTINCT t) FROM vehicles t GROUP BY 2
    UNION ALL
    SELECT 'drivers.driver_id', driver_id, count(*), count(DISTINCT t) FROM drivers t GROUP BY 2
    UNION ALL
    SELECT 'warehouses.warehouse_id', warehouse_id, count(*), count(DISTINCT t) FROM warehouses t GROUP BY 2
    UNION ALL
    SELECT 'staging.order_item_id', order_item_id, count(*), count(DISTINCT t) FROM staged_rows t GROUP BY 2
)
SELECT * FROM counts WHERE row_count > 1 OR key_value IS NULL
