-- uses: cleaned_entries
SELECT song_name || ' - ' || artists AS song_artists, avg(song_popularity::DOUBLE) AS song_popularity
FROM cleaned_entries
GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1
LIMIT 10
