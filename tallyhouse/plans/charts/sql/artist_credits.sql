-- uses: cleaned_entries
SELECT *,
    regexp_replace(unnest(string_split(artists, ',')), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS artist
FROM cleaned_entries
