-- uses: cleaned_shipments, cleaned_routes
WITH current AS (
    SELECT DISTINCT ON (shipment_id) *
    FROM cleaned_shipments
    WHERE shipment_id IS NOT NULL
    ORDER BY list_position(['Delivered', 'In Transit', 'Pending', 'Unknown'], status),
        COLUMNS(*) DESC NULLS LAST
), distances AS (
    SELECT shipment_id, sum(distance_km) AS km FROM (SELECT DISTINCT * FROM cleaned_routes) GROUP BY ALL
)
SELECT warehouse_id, strftime(ship_date, '%Y-%m') AS ship_month, count(*) AS shipments,
    count(*) FILTER (status = 'Delivered') AS delivered,
    count(*) FILTER (status = 'Delivered' AND actual_delivery > expected_delivery) AS delivered_late,
    sum(shipping_cost) AS shipping_cost, sum(km) AS distance_km
FROM current LEFT JOIN distances USING (shipment_id)
GROUP BY ALL
