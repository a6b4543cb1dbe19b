SELECT
    *,
    CASE WHEN release_date NOT LIKE '0000%'
        THEN TRY_CAST(left(release_date || '-01-01', 10) AS DATE) END AS release_date_clean,
    year(release_date_clean)::INTEGER AS release_year,
    (release_year // 10 * 10)::BIGINT AS decade,
    duration_ms::DOUBLE / 60000 AS duration_minutes
FROM clean_tracks
