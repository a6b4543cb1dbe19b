SELECT
    id,
    TRY_CAST(raw.popularity AS BIGINT) AS followers,
    genres,
    name,
    TRY_CAST(raw.popularity AS INTEGER) AS popularity
FROM filter_digits AS raw
