WITH readings AS (
    SELECT *, id AS artist_id, date_trunc('week', changed_at)::DATE AS read_week
    FROM first_artist_updates
    WHERE followers IS NOT NULL
),
weeks AS (
    SELECT
        artist_id,
        unnest(generate_series(min(read_week), max(read_week), INTERVAL 7 DAY))::DATE AS week_start
    FROM readings
    GROUP BY artist_id
),
closing AS (
    SELECT
        artist_id,
        week_start,
        count(*) FILTER (read_week = week_start) AS update_count,
        last(followers ORDER BY changed_at, update_id) AS followers
    FROM weeks
    JOIN readings USING (artist_id)
    WHERE read_week <= week_start
    GROUP BY artist_id, week_start
)
SELECT
    *,
    CASE WHEN lag(followers) OVER artist > 0
        THEN (followers::HUGEINT - lag(followers) OVER artist) / lag(followers) OVER artist
    END AS growth
FROM closing
WINDOW artist AS (PARTITION BY artist_id ORDER BY week_start)
