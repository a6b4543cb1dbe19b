WITH years AS (
    SELECT
        artist_id, release_year, count(*) AS tracks,
        release_year - lag(release_year) OVER (PARTITION BY artist_id ORDER BY release_year) AS gap
    FROM credited_tracks
    GROUP BY artist_id, release_year
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 5) OVER (PARTITION BY artist_id ORDER BY release_year) AS n
    FROM years
)
SELECT
    artist_id,
    n::INTEGER AS spell_no,
    min(release_year) AS first_year,
    max(release_year) AS last_year,
    sum(tracks)::BIGINT AS total_tracks,
    max(gap - 1) FILTER (gap > 5) AS silent_years
FROM numbered
GROUP BY artist_id, n
