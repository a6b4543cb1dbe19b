WITH listed AS (
    SELECT
        release_id, track.*, credit.artist_id,
        count(*) OVER (PARTITION BY release_id, credit.artist_id) * 2
            > count(*) OVER (PARTITION BY release_id) AS by_main_artist
    FROM (SELECT DISTINCT release_id, track_id FROM release_tracks)
    JOIN unique_tracks AS track ON track.id = track_id
    LEFT JOIN credited_tracks AS credit ON credit.id = track_id AND credit.credit_no = 1
)
SELECT
    release_id,
    lead_id,
    CASE
        WHEN total_tracks <= 3 THEN 'single'
        WHEN lead_id IS NULL THEN 'compilation'
        WHEN total_tracks >= 7 OR total_minutes >= 30 THEN 'album'
        ELSE 'ep'
    END AS release_type,
    release_year, total_tracks, total_minutes, avg_popularity, top_track_id
FROM (
    SELECT
        release_id,
        any_value(artist_id) FILTER (by_main_artist) AS lead_id,
        max(release_year) AS release_year,
        count(*) AS total_tracks,
        sum(duration_ms) FILTER (duration_ms > 0) / 60000 AS total_minutes,
        avg(popularity) AS avg_popularity,
        first(id ORDER BY popularity DESC NULLS LAST, id) AS top_track_id
    FROM listed
    GROUP BY release_id
)
