SELECT
    update_id, id, op, changed_at, received_at,
    CASE
        WHEN received_at < changed_at THEN 'early'
        WHEN received_at > changed_at + INTERVAL 24 HOUR THEN 'late'
        ELSE 'on_time'
    END AS timeliness
FROM first_track_updates
