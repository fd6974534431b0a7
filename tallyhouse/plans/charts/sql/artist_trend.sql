-- uses: artist_credits
SELECT artist, day, count(*) AS entries, count(DISTINCT country) AS countries, popularity_7d
FROM (
    SELECT artist, country, snapshot_date_fromapi AS day,
        avg(song_popularity::DOUBLE) OVER (
            PARTITION BY artist ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
        ) AS popularity_7d
    FROM artist_credits
    WHERE artist != '' AND day IS NOT NULL
)
GROUP BY ALL
