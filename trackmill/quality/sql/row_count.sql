SELECT count(*) AS total_rows FROM clean_tracks
