WITH leads AS (
    SELECT
        decade,
        count(*) AS tracks,
        row_number() OVER (PARTITION BY decade ORDER BY count(*) DESC) AS place,
        count(*) OVER (PARTITION BY decade) AS n
    FROM credited_tracks
    WHERE credit_no = 1
    GROUP BY decade, artist_id
),
differences AS (
    SELECT decade, sum(abs(a.tracks - b.tracks)) AS total
    FROM leads AS a
    JOIN leads AS b USING (decade)
    GROUP BY decade
)
SELECT
    decade,
    sum(tracks)::BIGINT AS total_tracks,
    count(*) AS lead_artists,
    sum(tracks) FILTER (place <= ceil(n / 100)) / total_tracks AS top_percent_share,
    any_value(total) / (2 * lead_artists * total_tracks) AS gini
FROM leads
JOIN differences USING (decade)
GROUP BY decade
