WITH cells AS (
    SELECT
        id, decade, artist_id, feature,
        CASE
            WHEN feature = 'loudness' THEN x
            WHEN feature = 'tempo' THEN if(x > 0, x, NULL)
            WHEN x BETWEEN 0 AND 1 THEN x
        END AS known
    FROM (
        SELECT track.*, artist_id
        FROM unique_tracks AS track
        LEFT JOIN credited_tracks AS credit ON credit.id = track.id AND credit_no = 1
    )
    UNPIVOT INCLUDE NULLS (
        x FOR feature IN (COLUMNS('^(danceability|energy|.*ness|valence|tempo)$'))
    )
),
averaged AS (
    SELECT
        *,
        avg(known) FILTER (artist_id IS NOT NULL) OVER (PARTITION BY feature, artist_id)
            AS by_artist,
        avg(known) OVER (PARTITION BY feature, decade) AS by_decade
    FROM cells
)
SELECT
    id,
    feature,
    coalesce(by_artist, by_decade) AS imputed_value,
    CASE WHEN by_artist IS NOT NULL THEN 'artist' WHEN by_decade IS NOT NULL THEN 'decade' END
        AS imputed_from
FROM averaged
WHERE known IS NULL
