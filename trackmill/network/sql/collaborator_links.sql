SELECT artist_a AS src, artist_b AS dst, shared_tracks AS weight FROM artist_collaborations
UNION ALL
SELECT artist_b, artist_a, shared_tracks FROM artist_collaborations
