SELECT
    decade,
    coalesce(round(TRY_CAST(COLUMNS('^avg_.*')::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
        COLUMNS('^avg_.*')) AS "\0",
    coalesce(round(TRY_CAST(finer::VARCHAR AS DECIMAL(38, 20)), 3)::DOUBLE, finer)
        AS avg_instrumentalness
FROM (
    SELECT
        decade,
        avg(danceability) AS avg_danceability,
        avg(energy) AS avg_energy,
        avg(tempo) AS avg_tempo,
        avg(duration_minutes) AS avg_duration_minutes,
        avg(valence) AS avg_valence,
        avg(instrumentalness) AS finer
    FROM gold_base
    GROUP BY decade
)
