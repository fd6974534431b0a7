-- uses: artist_credits
SELECT *
FROM (
    SELECT country, song_name, avg(song_popularity::DOUBLE) AS song_popularity
    FROM artist_credits
    WHERE artist = 'Zorvane Quillith' AND country IN ('US', 'HK', 'IN', 'FR', 'JP', 'BR')
    GROUP BY 1, 2
)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY song_popularity DESC NULLS LAST, song_name) <= 5
