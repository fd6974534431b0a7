-- uses: order_lines
-- DuckDB divides decimals as floats, so exact ratios are taken from integers, in thousandths.
SELECT round((sum(revenue) * 1000000)::HUGEINT // (count(DISTINCT order_id) * 1000) * 0.001, 2)
    AS avg_order_value
FROM order_lines
WHERE lower(status) = 'completed'
