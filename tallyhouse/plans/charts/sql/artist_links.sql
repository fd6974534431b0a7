-- uses: artist_credits
-- Artists who share a credit, in both directions, with the number of song titles they share.
WITH credited AS (SELECT DISTINCT song_name, artists, artist FROM artist_credits WHERE artist != '')
SELECT a.artist, b.artist AS partner, count(DISTINCT song_name) AS weight
FROM credited a JOIN credited b USING (song_name, artists)
WHERE a.artist != b.artist
GROUP BY ALL
