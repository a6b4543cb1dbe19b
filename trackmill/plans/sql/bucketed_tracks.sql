SELECT
    * EXCLUDE (above, up_to),
    (1 + len([edge FOR edge IN [0.2, 0.4, 0.6, 0.8] IF instrumentalness > edge::DOUBLE]))::INTEGER
        AS instrumentalness_rank,
    ['Mostly Vocal', 'Slightly Instrum.', 'Balanced', 'Mostly Instrum.', 'Instrumental']
        [instrumentalness_rank] AS instrumentalness_bucket
FROM gold_base
JOIN popularity_bands ON coalesce(popularity, 0) > above AND coalesce(popularity, 0) <= up_to
