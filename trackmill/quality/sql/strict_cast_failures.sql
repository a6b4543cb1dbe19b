WITH cells AS (
    SELECT 'raw_tracks' AS source_table, id, column_name, text
    FROM filter_date_shape
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (id, name, artists, id_artists))))
    UNION ALL
    SELECT 'raw_artists', id, column_name, text
    FROM filter_digits
    UNPIVOT (text FOR column_name IN (followers, popularity))
)
SELECT source_table, column_name, text AS bad_value, count(*) AS failed_rows, min(id) AS example_id
FROM cells
WHERE CASE
    WHEN column_name = 'release_date'
        THEN text LIKE '0000%' OR TRY_CAST(left(text || '-01-01', 10) AS DATE) IS NULL
    WHEN column_name = 'followers' THEN TRY_CAST(
        regexp_extract(text, '^[[:space:]]*([+-]?\d+)(\.0+)?[[:space:]]*$', 1) AS BIGINT) IS NULL
    WHEN column_name ~ 'danceability|energy|.*ness|valence|tempo' THEN NOT regexp_full_match(text,
        '[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)[[:space:]]*', 'i')
    ELSE TRY_CAST(
        regexp_extract(text, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER) IS NULL
END
GROUP BY ALL
