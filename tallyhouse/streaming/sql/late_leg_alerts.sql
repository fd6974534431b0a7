-- uses: cleaned_shipments, cleaned_routes
SELECT DISTINCT shipment_id, route_id, warehouse_id, ship_date, distance_km,
    actual_duration::BIGINT - expected_duration AS hours_late
FROM cleaned_shipments JOIN cleaned_routes USING (shipment_id)
WHERE status = 'Delivered' AND actual_duration > expected_duration
