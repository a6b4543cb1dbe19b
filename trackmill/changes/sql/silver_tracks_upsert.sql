WITH deciding AS (
    SELECT *
    FROM accepted_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT clean_tracks.* FROM clean_tracks ANTI JOIN deciding USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at, op, explicit_flag, lead_id)
    RENAME (update_id AS last_update_id)
FROM deciding
WHERE op <> 'delete'
