SELECT *
FROM (
    SELECT
        row_number() OVER () AS row_no, release_year, decade, popularity_bucket,
        COLUMNS('^(popularity|duration_minutes|danceability|energy|.*ness|valence|tempo)$')::DOUBLE
    FROM bucketed_tracks
)
UNPIVOT (x FOR measure IN (COLUMNS(* EXCLUDE (row_no, release_year, decade, popularity_bucket))))
WHERE isfinite(x)
