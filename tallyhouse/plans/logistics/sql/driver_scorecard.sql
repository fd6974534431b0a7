-- uses: shipment_detail
SELECT *, rank() OVER (PARTITION BY country ORDER BY on_time_percent DESC) AS driver_rank
FROM (
    SELECT country, driver_id, min(driver_name) AS driver_name,
        count(DISTINCT shipment_id) AS shipments, count(*) AS legs, sum(distance_km) AS distance_km,
        round(100000 * count(*) FILTER (status = 'Delivered' AND late_flag = 0) // count(*) * 0.001, 2)
            ::DECIMAL(5,2) AS on_time_percent
    FROM shipment_detail
    GROUP BY ALL
)
