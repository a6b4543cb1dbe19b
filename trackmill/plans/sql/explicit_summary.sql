SELECT
    decade,
    count(*) AS total_tracks,
    sum(explicit)::BIGINT AS total_explicit,
    round((total_explicit / total_tracks * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS explicit_percentage
FROM gold_base
GROUP BY decade
