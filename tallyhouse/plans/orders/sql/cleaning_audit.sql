-- uses: strict_values, lenient_values
SELECT policy,
    CASE
        WHEN customer_name IS NULL THEN 'no_customer'
        WHEN order_date IS NULL THEN 'bad_date'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN policy = 'lenient' THEN if(copy > 1, 'duplicate', 'kept')
        WHEN product_category IS NULL THEN 'no_category'
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN note IS NULL THEN 'no_note'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count, sum(amount) AS amount
FROM (
    SELECT 'strict' AS policy, *, 1 AS copy FROM strict_values
    UNION ALL
    SELECT 'lenient', *,
        row_number() OVER (
            PARTITION BY order_id, customer_name, order_date, product_category, amount, note
        )
    FROM lenient_values
)
GROUP BY 1, 2
