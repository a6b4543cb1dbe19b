WITH numeric_columns AS (
    SELECT decade, COLUMNS(* EXCLUDE (
        id, name, artists, id_artists, release_date, release_year, decade, duration_minutes
    ))::DOUBLE
    FROM gold_base
)
SELECT
    decade,
    column_name,
    count(number) AS checked_values,
    count(number) FILTER (NOT isfinite(number) OR NOT CASE
        WHEN column_name = 'popularity' THEN number BETWEEN 0 AND 100
        WHEN column_name = 'key' THEN number BETWEEN 0 AND 11
        WHEN column_name IN ('duration_ms', 'tempo', 'time_signature') THEN number > 0
        WHEN column_name = 'loudness' THEN true
        ELSE number BETWEEN 0 AND 1
    END) AS violations,
    violations / nullif(checked_values, 0) * 100 AS violation_percentage
FROM numeric_columns
UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (decade))))
GROUP BY decade, column_name
