SELECT * REPLACE (
    TRY_CAST(regexp_extract(followers, '^[[:space:]]*([+-]?\d+)(\.0+)?[[:space:]]*$', 1) AS BIGINT)
        AS followers,
    TRY_CAST(regexp_extract(popularity, '^\d+$') AS INTEGER) AS popularity
)
FROM artist_updates
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1
