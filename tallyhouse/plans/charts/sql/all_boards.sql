-- uses: top_songs_by_country, top_songs, top_artists, artist_top_songs
WITH boards(board, country, label, song_popularity) AS (
    SELECT 'country_songs', * FROM top_songs_by_country
    UNION ALL SELECT 'overall_songs', 'ALL', * FROM top_songs
    UNION ALL SELECT 'overall_artists', 'ALL', * FROM top_artists
    UNION ALL SELECT 'artist_songs', * FROM artist_top_songs
)
SELECT board, country, (row_number() OVER best_first)::INT AS position, label, song_popularity
FROM boards
WINDOW best_first AS (PARTITION BY board, country ORDER BY song_popularity DESC NULLS LAST, label)
