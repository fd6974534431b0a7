-- uses: artist_credits
SELECT artist, avg(song_popularity::DOUBLE) AS song_popularity
FROM artist_credits
GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1
LIMIT 10
