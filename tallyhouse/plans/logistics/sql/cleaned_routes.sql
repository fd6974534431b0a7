SELECT route_id, shipment_id,
    (
        try_cast(if(number = '', '0', number) AS DECIMAL(10,2))
        * if(contains(lower(distance), 'miles'), 1.609, 1.000)
    )::DECIMAL(14,5) AS distance_km,
    expected_duration, actual_duration
FROM (
    SELECT *, regexp_extract(distance, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS number
    FROM routes
)
