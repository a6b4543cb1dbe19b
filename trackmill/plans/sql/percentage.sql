SELECT
    release_year,
    round((sum(explicit) / count(*) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS explicit_percentage
FROM gold_base
GROUP BY release_year
