WITH undated AS (
    SELECT
        [
            id, name, popularity, duration_ms, explicit, artists, id_artists, release_date,
            danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness,
            liveness, valence, tempo, time_signature
        ] AS f
    FROM raw_tracks
    WHERE regexp_full_match(release_date, '\d{4}(-\d\d){0,2}') IS NOT TRUE
),
shifted AS (
    SELECT f, [
        n FOR n IN [1, 2, 3]
        IF regexp_full_match(f[8 + n], '\d{4}(-\d\d){0,2}') AND starts_with(f[7 + n], '[')
    ][1] AS k
    FROM undated
)
SELECT
    f[1] AS id,
    array_to_string([coalesce(part, '') FOR part IN f[2:2 + k]], ',') AS name,
    f[3 + k] AS popularity, f[4 + k] AS duration_ms, f[5 + k] AS explicit, f[6 + k] AS artists,
    f[7 + k] AS id_artists, f[8 + k] AS release_date, f[9 + k] AS danceability,
    f[10 + k] AS energy, f[11 + k] AS key, f[12 + k] AS loudness, f[13 + k] AS mode,
    f[14 + k] AS speechiness, f[15 + k] AS acousticness, f[16 + k] AS instrumentalness,
    f[17 + k] AS liveness, f[18 + k] AS valence, f[19 + k] AS tempo, f[20 + k] AS time_signature,
    k AS shifted_by
FROM shifted
WHERE k IS NOT NULL
