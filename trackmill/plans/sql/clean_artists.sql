SELECT
    id,
    TRY_CAST(regexp_extract(followers, '^[[:space:]]*([+-]?\d+)(\.0+)?[[:space:]]*$', 1) AS BIGINT)
        AS followers,
    genres,
    name,
    TRY_CAST(popularity AS INTEGER) AS popularity
FROM filter_digits
