SELECT
    artist_id,
    if(artist_id IN (SELECT id FROM raw_artists), 'rejected', 'absent') AS reason,
    count(*) AS total_tracks,
    count(*) FILTER (credit_no = 1) AS lead_tracks,
    min(id) AS example_track_id
FROM credited_tracks
WHERE artist_id NOT IN (SELECT id FROM unique_artists)
GROUP BY artist_id
