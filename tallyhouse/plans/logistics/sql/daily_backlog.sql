-- uses: cleaned_shipments
WITH spans AS (
    SELECT shipment_id, warehouse_id, min(COLUMNS('ship_date|_delivery'))
    FROM cleaned_shipments
    WHERE shipment_id IS NOT NULL AND warehouse_id IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT *, DATE '2025-01-01' + unnest(range(365))::INT AS day FROM spans WHERE ship_date IS NOT NULL
), states AS (
    SELECT *, ship_date <= day AND coalesce(actual_delivery > day, true) AS is_open FROM days
)
SELECT warehouse_id, day, count(*) FILTER (is_open) AS open_shipments,
    count(*) FILTER (is_open AND expected_delivery < day) AS overdue_shipments
FROM states
GROUP BY ALL
