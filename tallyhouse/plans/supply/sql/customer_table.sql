-- uses: staged_rows
SELECT DISTINCT ON (customer_id) * EXCLUDE order_item_id
FROM (
    SELECT order_item_id, customer_id, customer_fname AS first_name, customer_lname AS last_name,
        customer_email AS email, customer_segment AS segment, customer_city AS city,
        customer_state AS state, customer_country AS country, customer_street AS street,
        customer_zipcode AS zipcode
    FROM staged_rows
    WHERE customer_id IS NOT NULL
)
ORDER BY order_item_id DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
