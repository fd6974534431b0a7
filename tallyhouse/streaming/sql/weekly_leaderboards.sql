-- uses: cleaned_entries
SELECT country, week_start, (row_number() OVER best_first)::INT AS position, song_name,
    song_popularity, entries
FROM (
    SELECT country, date_trunc('week', snapshot_date_fromapi)::DATE AS week_start, song_name,
        avg(song_popularity::DOUBLE) AS song_popularity, count(*) AS entries
    FROM cleaned_entries
    WHERE snapshot_date_fromapi IS NOT NULL
    GROUP BY 1, 2, 3
)
WINDOW best_first AS (
    PARTITION BY country, week_start ORDER BY song_popularity DESC NULLS LAST, song_name
)
QUALIFY position <= 10
