-- uses: cleaned_entries
WITH before_cleaning AS (
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM typed_entries)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
), after_cleaning AS (
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM cleaned_entries)
    UNPIVOT (cleaned_null_count FOR column_name IN (COLUMNS(*)))
)
SELECT * FROM before_cleaning JOIN after_cleaning USING (column_name)
