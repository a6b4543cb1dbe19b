SELECT
    id,
    decade,
    popularity,
    50 * (rank() OVER era - 1 + count(*) OVER era) / count(*) OVER (PARTITION BY decade)
        AS decade_percentile,
    50 * (rank() OVER overall - 1 + count(*) OVER overall) / count(*) OVER () AS overall_percentile
FROM unique_tracks
WHERE popularity IS NOT NULL
WINDOW era AS (PARTITION BY decade ORDER BY popularity), overall AS (ORDER BY popularity)
