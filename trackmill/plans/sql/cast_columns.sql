SELECT
    id, name, popularity, duration_ms, explicit, artists, id_artists, release_date, danceability,
    energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence,
    tempo, time_signature
FROM (
    SELECT
        id, name, explicit, artists, id_artists, release_date,
        TRY_CAST(regexp_extract(
            COLUMNS('^(popularity|duration_ms|key|mode|time_signature)$'),
            '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER) AS "\1",
        TRY_CAST(regexp_extract(
            COLUMNS('^(danceability|energy|.*ness|valence|tempo)$'),
            '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)[[:space:]]*$',
            1, 'i') AS DOUBLE) AS "\1"
    FROM raw_tracks
)
