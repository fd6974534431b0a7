SELECT
    coalesce(
        MAP {'trcuk': 'Truck', 'lorrie': 'Lorry', 'vann': 'Van'}[lower(trim(vehicle_type, ' '))],
        vehicle_type
    ) AS vehicle_type,
    * EXCLUDE vehicle_type
FROM vehicles
