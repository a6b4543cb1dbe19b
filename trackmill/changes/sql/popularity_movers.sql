WITH closing AS (
    SELECT
        date_trunc('week', changed_at)::DATE AS week_start,
        id,
        name,
        if(op = 'delete', NULL, popularity) AS score
    FROM accepted_updates
    WHERE op = 'delete' OR popularity BETWEEN 0 AND 100
    QUALIFY row_number() OVER (
        PARTITION BY id, week_start ORDER BY changed_at DESC, update_id DESC
    ) = 1
),
moves AS (
    SELECT
        closing.*,
        score - lag(score, 1, track.popularity) OVER (PARTITION BY closing.id ORDER BY week_start)
            AS change,
        if(change > 0, 'up', 'down') AS direction
    FROM closing
    LEFT JOIN unique_tracks AS track
        ON track.id = closing.id AND track.popularity BETWEEN 0 AND 100
)
SELECT
    week_start,
    direction,
    (row_number() OVER (PARTITION BY week_start, direction ORDER BY abs(change) DESC, id))::INTEGER
        AS mover_rank,
    id, name, score AS popularity, change
FROM moves
WHERE change <> 0
QUALIFY mover_rank <= 10
