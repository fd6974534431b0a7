WITH RECURSIVE tidy AS (
    SELECT customer_id, country,
        lower(regexp_replace(COLUMNS('email|customer_name'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
    FROM shop_customers
), spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY email) AS b FROM tidy WHERE email != ''
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY customer_name, country)
    FROM tidy
    WHERE customer_name != '' AND country IS NOT NULL
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM tidy WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
), owned AS (
    SELECT customer_id, min(origin) AS person_id FROM reached GROUP BY ALL
), people AS (
    SELECT person_id, count(DISTINCT customer_id) AS accounts, count(order_id) AS person_orders
    FROM owned LEFT JOIN shop_orders USING (customer_id)
    GROUP BY ALL
)
SELECT * FROM owned JOIN people USING (person_id)
