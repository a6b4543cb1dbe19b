-- Each band holds the scores above `above`, up to and including `up_to`.
SELECT * FROM (VALUES
    (1, 'Top Hits', 90, 'inf'::DOUBLE),
    (2, 'Hits', 80, 90),
    (3, 'Very High', 60, 80),
    (4, 'High', 40, 60),
    (5, 'Medium', 20, 40),
    (6, 'Low', '-inf'::DOUBLE, 20)
) AS bands (popularity_rank, popularity_bucket, above, up_to)
