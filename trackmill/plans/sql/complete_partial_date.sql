SELECT
    id,
    release_date,
    CASE length(release_date) WHEN 4 THEN 'year' WHEN 7 THEN 'month' ELSE 'day' END
        AS date_precision,
    release_date_clean
FROM dated_tracks
