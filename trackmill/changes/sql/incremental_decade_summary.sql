-- Rebuilds and summarises the whole catalogue for each day.
WITH days AS (SELECT DISTINCT received_at::DATE AS as_of_date FROM first_track_updates),
deciding AS (
    SELECT *
    FROM days
    JOIN accepted_updates ON received_at::DATE <= as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, id ORDER BY changed_at DESC, update_id DESC
    ) = 1
),
catalogues AS (
    SELECT as_of_date, release_date, popularity FROM deciding WHERE op <> 'delete'
    UNION ALL
    SELECT as_of_date, release_date, popularity
    FROM (SELECT *, unnest((SELECT list(as_of_date) FROM days)) AS as_of_date FROM clean_tracks)
    ANTI JOIN deciding USING (as_of_date, id)
)
SELECT
    as_of_date,
    year(TRY_CAST(left(release_date || '-01-01', 10) AS DATE)) // 10 * 10 AS decade,
    count(*) AS total_tracks,
    round((sum(popularity) / count(popularity))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS average_popularity
FROM catalogues
WHERE decade >= 1920
GROUP BY 1, 2
