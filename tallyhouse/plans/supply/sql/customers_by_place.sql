-- uses: customer_table
SELECT country, state, count(*) AS customers, count(DISTINCT city) AS cities
FROM customer_table
GROUP BY ALL
