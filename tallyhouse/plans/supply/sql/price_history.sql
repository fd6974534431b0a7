-- uses: timed_rows
WITH prices AS (
    SELECT DISTINCT ON (product_card_id, order_date_read)
        product_card_id, order_date_read AS valid_from, product_price
    FROM timed_rows
    WHERE product_card_id IS NOT NULL AND product_price IS NOT NULL AND order_date_read IS NOT NULL
    ORDER BY order_item_id DESC NULLS LAST, product_price DESC
), changes AS (
    FROM prices
    QUALIFY product_price IS DISTINCT FROM
        lag(product_price) OVER (PARTITION BY product_card_id ORDER BY valid_from)
)
SELECT product_card_id, (row_number() OVER history)::INT AS version, product_price, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY product_card_id ORDER BY valid_from)
