SELECT DISTINCT ON (release_year, measure)
    release_year,
    measure,
    count(*) OVER (years RANGE CURRENT ROW) AS value_count,
    avg(x) OVER (years RANGE CURRENT ROW) AS mean_value,
    avg(x) OVER (years RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_mean,
    avg(x) OVER (years RANGE 4 PRECEDING) AS moving_mean
FROM finite_measures
WINDOW years AS (PARTITION BY measure ORDER BY release_year)
