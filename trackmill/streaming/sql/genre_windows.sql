SELECT
    time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(hours_back) AS window_start,
    genre,
    count(*) AS upsert_count,
    avg(popularity) AS avg_popularity
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM on_time_upserts)
JOIN artist_genres ON artist_id = lead_id
GROUP BY 1, 2
