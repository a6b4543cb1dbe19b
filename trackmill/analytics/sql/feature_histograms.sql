SELECT
    *,
    sum(value_count) OVER (histogram ORDER BY bin_no) / sum(value_count) OVER histogram
        AS cumulative_share
FROM (
    SELECT
        popularity_bucket,
        measure AS feature,
        if(x < 0, 0, coalesce([k FOR k IN range(1, 21) IF x <= k / 20][1], 21))::INTEGER AS bin_no,
        count(*) AS value_count
    FROM finite_measures
    WHERE measure NOT IN ('popularity', 'duration_minutes', 'loudness', 'tempo')
    GROUP BY ALL
)
WINDOW histogram AS (PARTITION BY popularity_bucket, feature)
