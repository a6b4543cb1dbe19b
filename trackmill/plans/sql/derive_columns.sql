SELECT id, release_date, duration_ms, release_year, decade, duration_minutes FROM dated_tracks
