SELECT
    release_year,
    (row_number() OVER (PARTITION BY release_year ORDER BY popularity DESC, id))::INTEGER
        AS track_rank,
    id, name, artists, popularity
FROM unique_tracks
WHERE popularity BETWEEN 0 AND 100
QUALIFY track_rank <= 10
