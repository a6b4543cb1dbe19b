WITH measures AS (
    SELECT decade, unnest([
        'popularity', 'duration_minutes', 'danceability', 'energy', 'loudness', 'speechiness',
        'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo'
    ]) AS measure
    FROM (SELECT DISTINCT decade FROM gold_base)
),
numbered AS MATERIALIZED (SELECT * FROM finite_measures),
observed AS (
    SELECT
        a.decade, a.measure AS measure_a, b.measure AS measure_b, count(*) AS pair_count,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM numbered AS a
    JOIN numbered AS b ON a.row_no = b.row_no AND a.measure < b.measure
    GROUP BY 1, 2, 3
)
SELECT decade, measure_a, measure_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM measures AS a (decade, measure_a)
JOIN measures AS b (decade, measure_b) USING (decade)
LEFT JOIN observed USING (decade, measure_a, measure_b)
WHERE measure_a < measure_b
