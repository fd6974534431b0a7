-- uses: complete_orders
-- Two names are at most one edit apart if they agree on both sides of a gap of at most one character.
WITH names AS (
    SELECT customer_name AS name, lower(customer_name) AS text, count(*) AS orders
    FROM complete_orders
    WHERE customer_name != ''
    GROUP BY ALL
), gaps AS (
    SELECT name, orders, left(text, cut) AS head, substr(text, cut + unnest([1, 2])) AS tail
    FROM (SELECT *, unnest(range(length(text) + 1)) AS cut FROM names)
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.orders AS orders_a, b.orders AS orders_b
FROM gaps a JOIN gaps b USING (head, tail)
WHERE a.name < b.name
