-- uses: shipment_detail
SELECT country, warehouse_name, count(*) AS total_shipments,
    count(*) FILTER (status = 'Delivered') AS delivered_shipments,
    round(100000 * count(*) FILTER (status = 'Delivered' AND late_flag = 0) // count(*) * 0.001, 2)
        ::DECIMAL(5,2) AS on_time_percent,
    round((sum(distance_km) * 100000)::HUGEINT // (count(distance_km) * 100) * 0.001, 2)
        ::DECIMAL(18,2) AS avg_distance_km,
    round((sum(shipping_cost) * 1000)::HUGEINT // count(shipping_cost) * 0.001, 2)
        ::DECIMAL(18,2) AS avg_shipping_cost,
    sum(shipping_cost) AS total_revenue
FROM shipment_detail
GROUP BY ALL
