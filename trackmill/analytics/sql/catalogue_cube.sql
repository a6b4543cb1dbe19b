SELECT
    coalesce(track.decade::VARCHAR, 'ALL') AS decade,
    coalesce(track.popularity_bucket, 'ALL') AS popularity_bucket,
    coalesce(track.instrumentalness_bucket, 'ALL') AS instrumentalness_bucket,
    count(*) AS total_tracks,
    count(DISTINCT id) AS distinct_tracks,
    sum(explicit)::BIGINT AS total_explicit,
    avg(popularity) AS avg_popularity
FROM bucketed_tracks AS track
GROUP BY CUBE (track.decade, track.popularity_bucket, track.instrumentalness_bucket)
HAVING count(*) > 0
