-- uses: strict_values
SELECT * FROM strict_values WHERE COLUMNS(*) IS NOT NULL
