WITH recovered AS (
    SELECT
        id, name, artists, id_artists, release_date,
        TRY_CAST(regexp_extract(COLUMNS('^(popularity|duration_ms|explicit)$'),
            '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER) AS "\1",
        year(TRY_CAST(left(release_date || '-01-01', 10) AS DATE)) // 10 * 10 AS decade
    FROM shifted_row_repair
),
curated AS (
    SELECT decade, popularity
    FROM (SELECT * FROM gold_base UNION ALL BY NAME SELECT * FROM recovered)
    WHERE id IS NOT NULL AND decade >= 1920
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY popularity DESC, name DESC, duration_ms DESC, explicit DESC, artists DESC,
            id_artists DESC, release_date DESC
    ) = 1
)
SELECT
    decade,
    count(*) FILTER (is_published) AS published_tracks,
    avg(popularity) FILTER (is_published) AS published_popularity,
    count(*) FILTER (NOT is_published) AS curated_tracks,
    avg(popularity) FILTER (NOT is_published) AS curated_popularity,
    curated_popularity - published_popularity AS popularity_shift
FROM (
    SELECT decade, popularity, true AS is_published FROM gold_base
    UNION ALL
    SELECT decade, popularity, false FROM curated
)
GROUP BY decade
