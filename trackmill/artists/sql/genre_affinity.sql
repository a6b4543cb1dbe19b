WITH sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS carriers FROM artist_genres)
SELECT
    a.genre AS genre_a,
    b.genre AS genre_b,
    count(*) AS shared_artists,
    a.carriers AS artists_a,
    b.carriers AS artists_b,
    count(*) * (SELECT count(DISTINCT artist_id) FROM artist_genres) / (a.carriers * b.carriers)
        AS lift
FROM sized AS a
JOIN sized AS b ON a.artist_id = b.artist_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.carriers, b.carriers
HAVING count(*) >= 2
