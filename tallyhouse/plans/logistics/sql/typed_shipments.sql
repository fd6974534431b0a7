SELECT shipment_id,
    try_cast(regexp_extract(
        COLUMNS('ship_date|_delivery'),
        '^[\s\v\x85\pZ]*((000[1-9]|00[1-9]\d|0[1-9]\d\d|[1-9]\d{3})-\d\d?-\d\d?)'
        || '([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?[\s\v\x85\pZ]*$',
        1
    ) AS DATE),
    warehouse_id, driver_id, vehicle_id, weight,
    coalesce(
        MAP {
            'delivered': 'Delivered', 'delvered': 'Delivered', 'pending': 'Pending',
            'in transit': 'In Transit'
        }[lower(trim(status, ' '))],
        'Unknown'
    ) AS status,
    try_cast(if(number = '', '0', number) AS DECIMAL(10,2)) AS shipping_cost
FROM (
    SELECT *, regexp_extract(shipping_cost, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS number
    FROM shipments
)
