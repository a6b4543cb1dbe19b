SELECT decade, popularity_bucket, id FROM bucketed_tracks ORDER BY decade, popularity_rank
