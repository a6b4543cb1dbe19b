SELECT *
FROM first_track_updates
WHERE op <> 'delete' AND received_at BETWEEN changed_at AND changed_at + INTERVAL 24 HOUR
