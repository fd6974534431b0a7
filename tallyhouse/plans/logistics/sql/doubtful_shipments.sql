-- uses: typed_shipments
SELECT *, count(*) AS row_count
FROM (
    SELECT warehouse_id,
        unnest([
            if(status = 'Unknown', 'unknown status', NULL),
            if(ship_date IS NULL, 'no ship date', NULL),
            if(actual_delivery < ship_date, 'delivered before dispatch', NULL),
            if(status = 'Delivered' AND actual_delivery IS NULL, 'delivered without a date', NULL),
            if(weight <= 0, 'weight not positive', NULL),
            if(shipping_cost < 0, 'negative cost', NULL)
        ]) AS doubt
    FROM typed_shipments
    UNION ALL
    SELECT warehouse_id, 'cost not a plain number'
    FROM shipments
    WHERE shipping_cost IS NOT NULL AND try_cast(regexp_extract(
        shipping_cost, '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
    ) AS DECIMAL(10,2)) IS NULL
)
WHERE doubt IS NOT NULL
GROUP BY ALL
