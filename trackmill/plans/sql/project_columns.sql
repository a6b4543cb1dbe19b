SELECT
    id, name, popularity, duration_ms, explicit, artists, id_artists, release_date, key, mode,
    time_signature
FROM clean_tracks
