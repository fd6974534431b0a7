-- uses: cleaned_entries
SELECT country, count(*) AS row_count, count(*) OVER () AS country_count
FROM cleaned_entries
GROUP BY country
