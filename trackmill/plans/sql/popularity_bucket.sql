SELECT id, popularity, popularity_bucket FROM bucketed_tracks
