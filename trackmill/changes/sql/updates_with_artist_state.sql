SELECT
    upsert.update_id,
    upsert.id AS track_id,
    upsert.changed_at,
    upsert.lead_id,
    coalesce(reading.followers, artist.followers) AS followers,
    reading.changed_at AS followers_as_of
FROM first_track_updates AS upsert
LEFT JOIN unique_artists AS artist ON artist.id = upsert.lead_id
LEFT JOIN first_artist_updates AS reading
    ON reading.id = upsert.lead_id
    AND reading.changed_at <= upsert.changed_at
    AND reading.followers IS NOT NULL
WHERE upsert.op <> 'delete'
QUALIFY row_number() OVER (
    PARTITION BY upsert.update_id ORDER BY reading.changed_at DESC, reading.update_id DESC
) = 1
