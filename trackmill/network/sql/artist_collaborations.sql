SELECT
    a.artist_id AS artist_a,
    b.artist_id AS artist_b,
    count(*) AS shared_tracks,
    min(a.release_year) AS first_year,
    max(a.release_year) AS last_year,
    avg(a.popularity) AS avg_popularity
FROM credited_tracks AS a
JOIN credited_tracks AS b ON a.id = b.id AND a.artist_id < b.artist_id
GROUP BY 1, 2
