SELECT
    decade,
    instrumentalness_bucket,
    total_tracks,
    coalesce(round(TRY_CAST(COLUMNS('^avg_.*')::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
        COLUMNS('^avg_.*')) AS "\0"
FROM (
    SELECT
        decade,
        instrumentalness_bucket,
        count(*) AS total_tracks,
        sum(popularity) / count(popularity) AS avg_popularity,
        avg(energy) AS avg_energy,
        avg(valence) AS avg_valence,
        avg(instrumentalness) AS avg_instrumentalness,
        avg(danceability) AS avg_danceability,
        avg(duration_minutes) AS avg_duration_minutes
    FROM bucketed_tracks
    GROUP BY decade, instrumentalness_bucket
)
