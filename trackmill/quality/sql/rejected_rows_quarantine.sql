SELECT * FROM (
    SELECT
        'raw_tracks' AS source_table,
        id,
        CASE
            WHEN release_date IS NULL THEN 'missing_date'
            WHEN NOT regexp_full_match(release_date, '\d{4}(-\d\d){0,2}') THEN 'malformed_date'
        END AS reason,
        release_date AS bad_value
    FROM raw_tracks
    UNION ALL
    SELECT
        'raw_tracks',
        id,
        CASE
            WHEN release_year IS NULL THEN 'impossible_date'
            WHEN release_year < 1920 THEN 'before_1920'
        END,
        release_date
    FROM dated_tracks
    UNION ALL
    SELECT
        'raw_artists',
        id,
        CASE
            WHEN popularity IS NULL THEN 'missing_popularity'
            WHEN NOT regexp_full_match(popularity, '\d+') THEN 'malformed_popularity'
        END,
        popularity
    FROM raw_artists
)
WHERE reason IS NOT NULL
