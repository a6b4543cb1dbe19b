WITH deliveries AS (
    SELECT
        *,
        (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay,
        row_number() OVER (PARTITION BY source_table, update_id ORDER BY received_at) = 1 AS is_new
    FROM (
        SELECT 'track_updates' AS source_table, update_id, changed_at, received_at
        FROM track_updates
        UNION ALL
        SELECT 'artist_updates', update_id, changed_at, received_at FROM artist_updates
    )
)
SELECT
    source_table,
    received_at::DATE AS received_date,
    count(*) AS received_rows,
    count(*) FILTER (is_new) AS new_updates,
    count(*) FILTER (NOT is_new) AS resent_rows,
    count(*) FILTER (is_new AND delay > 86400) AS late_updates,
    count(*) FILTER (is_new AND delay < 0) AS early_updates,
    max(delay) FILTER (is_new) AS max_delay_seconds
FROM deliveries
GROUP BY ALL
