WITH cells AS (
    SELECT
        file_name,
        generate_subscripts(header_names, 1)::INTEGER AS column_no,
        unnest(header_names) AS column_name,
        unnest(if(line_class = 'record', fields, [])) AS text
    FROM classified_track_lines
),
parsed AS (
    SELECT *, regexp_extract(text, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS digits FROM cells
)
SELECT
    file_name,
    column_no,
    column_name,
    count(text) AS value_count,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(TRY_CAST(digits AS INTEGER)) THEN 'int'
        WHEN count(TRY_CAST(digits AS BIGINT)) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(text,
            '[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)[[:space:]]*', 'i'
        )) THEN 'double'
        WHEN count(*) FILTER (lower(text) IN ('true', 'false')) THEN 'boolean'
        WHEN count(TRY_CAST(text AS DATE)) FILTER (
            regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text NOT LIKE '0000%'
        ) THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM parsed
GROUP BY file_name, column_no, column_name
