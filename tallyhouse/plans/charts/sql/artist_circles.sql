-- uses: artist_links, unique_artists
WITH RECURSIVE reached(artist, origin) AS (
    SELECT artist, artist
    FROM unique_artists
    WHERE artist != '' AND artist NOT IN (SELECT artist FROM artist_links WHERE partner < artist)
    UNION
    SELECT partner, origin FROM reached JOIN artist_links USING (artist) WHERE origin < partner
), placed AS (
    SELECT artist, min(origin) AS circle FROM reached GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY circle) AS circle_size,
    (SELECT count(*) FROM artist_links WHERE artist = placed.artist) AS collaborators
FROM placed
