SELECT
    decade,
    CASE WHEN key BETWEEN 0 AND 11 AND mode IN (0, 1)
        THEN string_split('C C# D D# E F F# G G# A A# B', ' ')[key + 1]
            || if(mode = 1, ' major', ' minor')
        ELSE 'unknown'
    END AS key_name,
    count(*) AS total_tracks,
    count(*) / sum(count(*)) OVER (PARTITION BY decade) AS decade_share,
    avg(popularity) AS avg_popularity
FROM gold_base
GROUP BY 1, 2
