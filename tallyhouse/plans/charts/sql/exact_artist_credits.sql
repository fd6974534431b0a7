-- uses: artist_credits
SELECT country, artist, count(*) AS credits,
    (sum(count(*)) OVER (PARTITION BY country))::BIGINT AS country_credits
FROM artist_credits
WHERE artist != ''
GROUP BY 1, 2
