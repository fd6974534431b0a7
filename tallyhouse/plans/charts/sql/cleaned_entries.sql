-- uses: typed_entries
SELECT * REPLACE (coalesce(country, 'N/A') AS country)
FROM typed_entries
WHERE song_name IS NOT NULL AND artists IS NOT NULL
