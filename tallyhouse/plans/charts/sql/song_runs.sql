-- uses: cleaned_entries
SELECT country, track_id, min(day) AS first_day, max(day) AS last_day,
    count(DISTINCT day)::INT AS days, min(daily_rank_top50list) AS best_rank
FROM (
    SELECT *, snapshot_date_fromapi AS day,
        day - (dense_rank() OVER (PARTITION BY country, track_id ORDER BY day))::INT AS run
    FROM cleaned_entries
    WHERE track_id IS NOT NULL AND day IS NOT NULL
)
GROUP BY country, track_id, run
