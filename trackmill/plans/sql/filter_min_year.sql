SELECT id, release_date, release_year FROM dated_tracks WHERE release_year >= 1920
