-- uses: extract_cells
WITH dated AS (
    SELECT *,
        try_strptime(
            regexp_extract(
                if(suffix(column_name, '_date'), cell, NULL),
                '^[\s\v\x85\pZ]*(\d\d?/\d\d?/(000[1-9]|00[1-9]\d|0[1-9]\d\d|[1-9]\d{3})'
                || ' ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)[\s\v\x85\pZ]*$',
                1
            ),
            ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']
        ) AS time
    FROM extract_cells
)
SELECT column_name, count(line) - count(cell) AS empty_count,
    count(cell) FILTER (refused OR suffix(column_name, '_date') AND time IS NULL) AS bad_count
FROM (DESCRIBE supply_extract) LEFT JOIN dated USING (column_name)
GROUP BY ALL
