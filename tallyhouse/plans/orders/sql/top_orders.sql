-- uses: distinct_orders
SELECT * FROM distinct_orders ORDER BY amount DESC, COLUMNS(*) NULLS LAST LIMIT 10
