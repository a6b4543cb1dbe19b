SELECT id, popularity_bucket, popularity_rank, instrumentalness_bucket, instrumentalness_rank
FROM bucketed_tracks
