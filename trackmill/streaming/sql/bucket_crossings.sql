SELECT
    update_id,
    id,
    changed_at,
    lag(popularity_bucket) OVER track AS old_bucket,
    popularity_bucket AS new_bucket,
    if(popularity > lag(popularity) OVER track, 'up', 'down') AS direction
FROM on_time_upserts
JOIN popularity_bands ON popularity > above AND popularity <= up_to
WINDOW track AS (PARTITION BY id ORDER BY changed_at, update_id)
QUALIFY old_bucket <> new_bucket
