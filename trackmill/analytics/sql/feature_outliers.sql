WITH centred AS (
    SELECT *, median(measured_value) OVER (PARTITION BY decade, measure) AS median_value
    FROM (SELECT id, decade, duration_minutes, loudness, tempo FROM unique_tracks)
    UNPIVOT (measured_value FOR measure IN (duration_minutes, loudness, tempo))
),
spread AS (
    SELECT
        id, measure, decade, measured_value, median_value,
        median(abs(measured_value - median_value)) OVER (PARTITION BY decade, measure)
            AS median_deviation
    FROM centred
)
SELECT *, 0.6745 * (measured_value - median_value) / median_deviation AS score
FROM spread
WHERE median_deviation > 0 AND abs(score) > 3.5
