WITH copies(table_name, copies) AS (
    SELECT 'chart_entries', count(*) FROM chart_entries t GROUP BY t
    UNION ALL SELECT 'messy_orders', count(*) FROM messy_orders t GROUP BY t
    UNION ALL SELECT 'supply_extract', count(*) FROM supply_extract t GROUP BY t
    UNION ALL SELECT 'shipments', count(*) FROM shipments t GROUP BY t
    UNION ALL SELECT 'routes', count(*) FROM routes t GROUP BY t
    UNION ALL
    SELECT unnest(['chart_entries', 'messy_orders', 'supply_extract', 'shipments', 'routes']), 0
)
SELECT table_name, sum(copies)::BIGINT AS row_count,
    sum(greatest(copies - 1, 0))::BIGINT AS duplicate_rows, count(*) FILTER (copies > 1) AS repeated_rows
FROM copies
GROUP BY ALL
