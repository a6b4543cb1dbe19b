SELECT id, release_date, release_year FROM dated_tracks
