-- uses: cleaned_entries
SELECT artist, avg(song_popularity::DOUBLE) AS song_popularity
FROM (SELECT *, unnest(string_split(artists, ',')) AS artist FROM cleaned_entries)
GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1
LIMIT 10
