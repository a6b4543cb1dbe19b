SELECT * FROM raw_tracks
