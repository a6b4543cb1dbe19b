WITH layouts (table_name, column_names) AS (VALUES
    ('tracks_clean', [
        'id', 'name', 'popularity', 'duration_ms', 'explicit', 'artists', 'id_artists',
        'release_date', 'danceability', 'energy', 'key', 'loudness', 'mode', 'speechiness',
        'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo', 'time_signature'
    ]),
    ('artists_clean', ['id', 'followers', 'genres', 'name', 'popularity'])
)
SELECT
    *,
    CASE
        WHEN column_name ~ 'popularity|duration_ms|key|mode|time_signature' THEN 'int'
        WHEN column_name ~ 'danceability|energy|.*ness|valence|tempo' THEN 'double'
        WHEN column_name = 'followers' THEN 'bigint'
        ELSE 'string'
    END AS data_type,
    true AS is_nullable
FROM (
    SELECT
        table_name,
        generate_subscripts(column_names, 1)::INTEGER AS column_no,
        unnest(column_names) AS column_name
    FROM layouts
)
