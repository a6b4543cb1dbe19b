SELECT
    decade,
    count(*) AS total_tracks,
    round((sum(popularity) / count(popularity))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS average_popularity
FROM gold_base
GROUP BY decade
