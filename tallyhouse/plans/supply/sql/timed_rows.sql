-- uses: staged_rows
-- The staged rows with both dates read, as order_date_read and shipping_date_read.
SELECT *,
    try_strptime(
        regexp_extract(
            COLUMNS('.*_date$'),
            '^[\s\v\x85\pZ]*(\d\d?/\d\d?/(000[1-9]|00[1-9]\d|0[1-9]\d\d|[1-9]\d{3})'
            || ' ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)[\s\v\x85\pZ]*$',
            1
        ),
        ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']
    ) AS '\0_read'
FROM staged_rows
