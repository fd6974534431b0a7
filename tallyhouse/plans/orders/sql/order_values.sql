-- Every raw order with missing markers nulled, date and amount read, and title-cased text beside it.
WITH cells AS (
    SELECT if(COLUMNS(*) IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ), NULL, COLUMNS(*))
    FROM messy_orders
), stripped AS (
    SELECT *, regexp_replace(COLUMNS(*), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS '\0_stripped'
    FROM cells
), split AS (
    SELECT *,
        regexp_extract(
            order_date_stripped,
            '^(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4})'
            || '(?:[ T]((?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?))?$',
            ['day', 'time']
        ) AS parts
    FROM stripped
)
SELECT order_id, note,
    array_to_string(list_transform(
        regexp_extract_all(COLUMNS('^(order_id|customer_name|product_category).*'), '\pL+|\PL+'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS '\0_titled',
    if(
        contains(parts.day, '0000'),
        NULL,
        try_cast(regexp_replace(parts.day, '^(\d\d?)/(\d\d?)/(\d{4})$', '\3-\1-\2') AS DATE)
    ) + if(parts.time = '', '0:00', parts.time)::TIME AS order_date,
    try_cast(
        regexp_extract(amount_stripped, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18,2)
    ) AS amount
FROM split
