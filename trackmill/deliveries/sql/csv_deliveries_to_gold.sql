WITH tracks AS (
    SELECT
        year(TRY_CAST(left(release_date || '-01-01', 10) AS DATE)) AS release_year,
        TRY_CAST(regexp_extract(COLUMNS('^(popularity|explicit)$'),
            '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER) AS "\1"
    FROM csv_scan
    WHERE regexp_full_match(release_date, '\d{4}(-\d\d){0,2}')
)
SELECT
    release_year // 10 * 10 AS decade,
    count(*) AS total_tracks,
    round((sum(popularity) / count(popularity))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS average_popularity,
    sum(explicit)::BIGINT AS total_explicit,
    round((total_explicit / total_tracks * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS explicit_percentage
FROM tracks
WHERE release_year >= 1920
GROUP BY 1
