WITH gapped AS (
    SELECT *, changed_at > lag(changed_at) OVER artist + INTERVAL 30 MINUTE AS follows_gap
    FROM on_time_upserts
    WHERE lead_id IS NOT NULL
    WINDOW artist AS (PARTITION BY lead_id ORDER BY changed_at)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY lead_id ORDER BY changed_at) AS n
    FROM gapped
)
SELECT
    lead_id,
    min(changed_at) AS session_start,
    max(changed_at) AS session_end,
    count(*) AS upsert_count,
    count(DISTINCT id) AS track_count
FROM numbered
GROUP BY lead_id, n
