SELECT
    decade,
    genre,
    count(*) AS total_tracks,
    count(*) / any_value(decade_tracks) AS decade_share,
    count(*) FILTER (explicit = 1) AS explicit_tracks,
    avg(popularity) AS avg_popularity,
    avg(energy) AS avg_energy,
    avg(instrumentalness) AS avg_instrumentalness
FROM (SELECT *, count(*) OVER (PARTITION BY decade) AS decade_tracks FROM unique_tracks)
JOIN (SELECT DISTINCT id, genre FROM credited_tracks JOIN artist_genres USING (artist_id))
    USING (id)
GROUP BY decade, genre
