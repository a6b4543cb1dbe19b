SELECT
    track.id AS track_id,
    artist_id,
    credit_no,
    release_year,
    track.popularity AS track_popularity,
    artist.id IS NOT NULL AS is_listed,
    artist.name AS artist_name,
    followers,
    artist.popularity AS artist_popularity
FROM credited_tracks AS track
LEFT JOIN unique_artists AS artist ON artist.id = artist_id
