WITH worded AS (
    SELECT row_number() OVER () AS number, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT number, is_item, id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
), windows AS (
    SELECT id, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), hits AS (
    SELECT number, windows.id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM runs
    JOIN (SELECT DISTINCT len(run) AS size FROM windows) ON size <= len(runs.run)
    JOIN windows ON windows.run = runs.run[1:size]
    WHERE NOT is_item
), found AS (
    SELECT number, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (number)
WHERE NOT is_item
