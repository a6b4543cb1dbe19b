SELECT id, release_date FROM clean_tracks ORDER BY id NULLS LAST, release_date LIMIT 10
