-- uses: cleaned_entries
WITH days AS (SELECT DISTINCT country, snapshot_date_fromapi AS day FROM cleaned_entries)
SELECT country, seen.day + 1 AS first_day, min(later.day) - 1 AS last_day,
    (last_day - seen.day)::INT AS days
FROM days seen JOIN days later USING (country)
WHERE later.day > seen.day
GROUP BY country, seen.day
HAVING min(later.day) > seen.day + 1
