SELECT
    id, name, decade, popularity, popularity_bucket,
    ['Mostly Vocal', 'Slightly Instrum.', 'Balanced', 'Mostly Instrum.', 'Instrumental'][band + 1]
        AS instrumentalness_bucket,
    row_number() OVER (ORDER BY decade, popularity_rank, band, id) AS sort_position
FROM (
    SELECT *, len([e FOR e IN [0.2, 0.4, 0.6, 0.8] IF instrumentalness > e::DOUBLE]) AS band
    FROM unique_tracks
)
JOIN popularity_bands ON coalesce(popularity, 0) > above AND coalesce(popularity, 0) <= up_to
