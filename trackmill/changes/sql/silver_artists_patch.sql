SELECT
    id,
    last(followers ORDER BY step) FILTER (followers IS NOT NULL) AS followers,
    last(genres ORDER BY step) FILTER (genres IS NOT NULL) AS genres,
    last(name ORDER BY step) FILTER (name IS NOT NULL) AS name,
    last(popularity ORDER BY step) FILTER (popularity IS NOT NULL) AS popularity,
    count(update_id) AS update_count
FROM (
    SELECT *, 0 AS step FROM unique_artists
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY changed_at, update_id) AS step FROM first_artist_updates
)
GROUP BY id
