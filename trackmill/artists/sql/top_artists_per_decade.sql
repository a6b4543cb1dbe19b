SELECT
    decade,
    (row_number() OVER (PARTITION BY decade ORDER BY popularity_points DESC, artist_id))::INTEGER
        AS artist_rank,
    artist_id, name, total_tracks, popularity_points
FROM (
    SELECT
        decade, artist_id, count(*) AS total_tracks,
        sum(coalesce(popularity, 0))::BIGINT AS popularity_points
    FROM credited_tracks
    GROUP BY decade, artist_id
)
JOIN unique_artists ON id = artist_id
QUALIFY artist_rank <= 10
