SELECT DISTINCT id AS artist_id, unnest(genre_list) AS genre FROM unique_artists
