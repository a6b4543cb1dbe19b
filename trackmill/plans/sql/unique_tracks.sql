WITH versions AS (
    SELECT * REPLACE (
        if(isfinite(danceability), danceability, NULL) AS danceability,
        if(isfinite(energy), energy, NULL) AS energy,
        if(isfinite(loudness), loudness, NULL) AS loudness,
        if(isfinite(speechiness), speechiness, NULL) AS speechiness,
        if(isfinite(acousticness), acousticness, NULL) AS acousticness,
        if(isfinite(instrumentalness), instrumentalness, NULL) AS instrumentalness,
        if(isfinite(liveness), liveness, NULL) AS liveness,
        if(isfinite(valence), valence, NULL) AS valence,
        if(isfinite(tempo), tempo, NULL) AS tempo
    )
    FROM gold_base
    WHERE id IS NOT NULL
)
SELECT
    * EXCLUDE (copies),
    (sum(copies) OVER (PARTITION BY id))::BIGINT AS source_rows,
    count(*) OVER (PARTITION BY id) AS version_count
FROM (SELECT *, count(*) AS copies FROM versions GROUP BY ALL)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY popularity DESC, name DESC, duration_ms DESC, explicit DESC, artists DESC,
        id_artists DESC, release_date DESC, danceability DESC, energy DESC, key DESC, loudness DESC,
        mode DESC, speechiness DESC, acousticness DESC, instrumentalness DESC, liveness DESC,
        valence DESC, tempo DESC, time_signature DESC
) = 1
