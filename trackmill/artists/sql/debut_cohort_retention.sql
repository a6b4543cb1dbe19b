WITH debuts AS (
    SELECT
        artist_id,
        min(decade) AS debut_decade,
        count(*) OVER (PARTITION BY min(decade)) AS cohort_size
    FROM credited_tracks
    GROUP BY artist_id
)
SELECT
    debut_decade,
    decade,
    count(DISTINCT artist_id) AS active_artists,
    active_artists / any_value(cohort_size) AS retained_share
FROM credited_tracks
JOIN debuts USING (artist_id)
GROUP BY debut_decade, decade
