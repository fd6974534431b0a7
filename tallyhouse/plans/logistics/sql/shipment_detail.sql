-- uses: cleaned_shipments, cleaned_routes, cleaned_vehicles
SELECT shipment_id, warehouse_name, country, driver_id,
    concat(first_name, ' ', last_name) AS driver_name, vehicle_id, license_plate, vehicle_type, status,
    ship_date, expected_delivery, actual_delivery, distance_km, weight, shipping_cost,
    expected_duration, actual_duration, if(actual_duration > expected_duration, 1, 0) AS late_flag
FROM cleaned_shipments
JOIN cleaned_routes USING (shipment_id)
JOIN cleaned_vehicles USING (vehicle_id)
JOIN warehouses USING (warehouse_id)
JOIN drivers USING (driver_id)
