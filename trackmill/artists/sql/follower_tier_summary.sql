SELECT
    if(followers >= 0, length(followers::VARCHAR), 0)::INTEGER AS follower_tier,
    count(*) AS total_tracks,
    count(DISTINCT credit.artist_id) AS lead_artists,
    count(*) FILTER (track.popularity > 80) AS hit_tracks,
    avg(track.popularity) AS avg_popularity,
    avg(track.danceability) AS avg_danceability,
    avg(track.energy) AS avg_energy
FROM unique_tracks AS track
LEFT JOIN credited_tracks AS credit ON credit.id = track.id AND credit.credit_no = 1
LEFT JOIN unique_artists AS artist ON artist.id = credit.artist_id
GROUP BY 1
