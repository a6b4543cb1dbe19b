SELECT
    artist.id AS artist_id,
    artist.name,
    followers,
    count(track.id) AS total_tracks,
    count(*) FILTER (credit_no = 1) AS lead_tracks,
    count(*) FILTER (explicit = 1) AS explicit_tracks,
    min(release_year) AS first_year,
    max(release_year) AS last_year,
    count(DISTINCT release_year) AS active_years,
    avg(track.popularity) AS avg_popularity,
    first(track.id ORDER BY track.popularity DESC NULLS LAST, track.id) AS top_track_id
FROM unique_artists AS artist
LEFT JOIN credited_tracks AS track ON track.artist_id = artist.id
GROUP BY 1, 2, 3
