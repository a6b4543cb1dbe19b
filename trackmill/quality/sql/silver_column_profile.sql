WITH numbers AS (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (id, name, explicit, artists, id_artists, release_date))::DOUBLE
        FROM clean_tracks
    ) ON COLUMNS(*) INTO NAME column_name VALUE number
)
SELECT
    column_name,
    (SELECT count(*) FROM clean_tracks) AS total_rows,
    (SELECT count(*) FROM clean_tracks) - count(number) AS null_rows,
    count(*) FILTER (NOT isfinite(number)) AS non_finite_rows,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number,
    NULL::VARCHAR AS min_text,
    NULL::VARCHAR AS max_text
FROM unnest([
    'popularity', 'duration_ms', 'danceability', 'energy', 'key', 'loudness', 'mode', 'speechiness',
    'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo', 'time_signature'
]) AS profiled (column_name)
LEFT JOIN numbers USING (column_name)
GROUP BY column_name
UNION ALL
SELECT 'release_date', count(*), 0, 0, NULL, NULL, min(release_date), max(release_date)
FROM clean_tracks
