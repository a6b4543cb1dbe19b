SELECT id, release_year, decade FROM dated_tracks
