-- uses: cleaned_entries
WITH charted AS (
    SELECT *, count(*) OVER (PARTITION BY chart_month, country) AS tracks
    FROM (
        SELECT DISTINCT strftime(snapshot_date_fromapi, '%Y-%m') AS chart_month, country, track_id
        FROM cleaned_entries
        WHERE track_id IS NOT NULL AND snapshot_date_fromapi IS NOT NULL
    )
)
SELECT chart_month, a.country AS country_a, b.country AS country_b, count(*) AS shared_tracks,
    count(*) / (max(a.tracks + b.tracks) - count(*)) AS similarity
FROM charted a JOIN charted b USING (chart_month, track_id)
WHERE a.country < b.country
GROUP BY ALL
