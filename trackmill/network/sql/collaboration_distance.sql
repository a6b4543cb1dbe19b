WITH RECURSIVE reached (artist_id, hops, via_artist_id) USING KEY (artist_id) AS (
    (
        SELECT src, 0, NULL::VARCHAR
        FROM collaborator_links
        GROUP BY src
        ORDER BY count(*) DESC, src
        LIMIT 1
    )
    UNION ALL
    SELECT dst, hops + 1, min(src)
    FROM reached
    JOIN collaborator_links ON src = artist_id
    WHERE dst NOT IN (SELECT artist_id FROM recurring.reached)
    GROUP BY dst, hops
)
SELECT *
FROM (SELECT DISTINCT src AS artist_id FROM collaborator_links)
LEFT JOIN reached USING (artist_id)
