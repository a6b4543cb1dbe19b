SELECT
    decade,
    count(*) AS total_tracks,
    count(*) FILTER (popularity_rank = 1) AS top_hits,
    count(*) FILTER (popularity_rank = 2) AS hits,
    count(*) FILTER (popularity_rank = 3) AS very_high,
    count(*) FILTER (popularity_rank = 4) AS high,
    count(*) FILTER (popularity_rank = 5) AS medium,
    count(*) FILTER (popularity_rank = 6) AS low,
    (top_hits + hits) / (SELECT nullif(count(*), 0) FROM gold_base WHERE popularity > 80)
        AS share_of_hits
FROM bucketed_tracks
GROUP BY decade
