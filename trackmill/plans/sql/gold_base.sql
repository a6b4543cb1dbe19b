SELECT * EXCLUDE (release_date_clean) REPLACE (
    TRY_CAST(regexp_extract(explicit, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER)
        AS explicit
)
FROM dated_tracks
WHERE release_year >= 1920
