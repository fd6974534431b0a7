-- One row per cell of the export, with its typed value as text and whether staging refuses it.
WITH cells AS (
    SELECT line, column_name, nullif(cell, '') AS cell,
        regexp_extract(
            cell,
            '^[\s\v\x85\pZ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v\x85\pZ]*$',
            1
        ) AS number
    FROM (SELECT row_number() OVER () AS line, * FROM supply_extract)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line)))
), whole AS (
    SELECT *, if(try_cast(number AS DOUBLE) % 1 = 0, number, NULL) AS integer FROM cells
)
SELECT line, column_name, cell,
    CASE
        WHEN column_name LIKE 'days_for_%' OR column_name IN (
            'late_delivery_risk', 'category_id', 'department_id', 'order_item_quantity',
            'product_category_id', 'product_status'
        ) THEN try_cast(integer AS INT)::TEXT
        WHEN suffix(column_name, '_id') THEN try_cast(integer AS BIGINT)::TEXT
        WHEN column_name IN (
            'benefit_per_order', 'sales_per_customer', 'order_item_discount',
            'order_item_product_price', 'sales', 'order_item_total', 'order_profit_per_order',
            'product_price'
        ) THEN try_cast(number AS DECIMAL(18,4))::TEXT
        WHEN column_name IN ('order_item_discount_rate', 'order_item_profit_ratio')
            THEN try_cast(number AS DECIMAL(18,6))::TEXT
        WHEN column_name IN ('latitude', 'longitude') THEN try_cast(number AS DECIMAL(10,6))::TEXT
        WHEN length(cell) <= CASE
            WHEN column_name IN (
                'type', 'delivery_status', 'customer_zipcode', 'order_date', 'shipping_date'
            ) THEN 50
            WHEN column_name IN ('customer_segment', 'market', 'order_status', 'shipping_mode') THEN 100
            WHEN column_name IN ('product_description', 'product_image') THEN 65535
            ELSE 255
        END THEN cell
    END AS value,
    cell IS NOT NULL AND value IS NULL AS refused
FROM whole
