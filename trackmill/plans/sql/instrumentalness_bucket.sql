SELECT id, instrumentalness, instrumentalness_bucket FROM bucketed_tracks
