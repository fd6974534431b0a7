-- uses: cleaned_entries
SELECT coalesce(album_release_date::TEXT, 'N/A') AS album_release_date, count(*) AS row_count
FROM cleaned_entries
GROUP BY 1
