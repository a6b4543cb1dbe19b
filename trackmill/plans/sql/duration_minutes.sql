SELECT id, duration_ms, duration_minutes FROM dated_tracks
