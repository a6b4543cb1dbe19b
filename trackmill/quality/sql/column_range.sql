SELECT min(release_date) AS min_release_date, max(release_date) AS max_release_date
FROM clean_tracks
