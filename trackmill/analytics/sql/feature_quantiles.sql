SELECT
    decade,
    measure,
    count(*) AS value_count,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75,
    quantile_cont(x, 0.95) AS p95
FROM finite_measures
GROUP BY decade, measure
