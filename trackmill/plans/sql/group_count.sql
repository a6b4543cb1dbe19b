SELECT decade, instrumentalness_bucket, count(*) AS total_tracks FROM bucketed_tracks GROUP BY ALL
