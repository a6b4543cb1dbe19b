WITH RECURSIVE assigned (artist_id, genre, assigned_round) USING KEY (artist_id) AS (
    SELECT id, genre_list[1], 0 FROM unique_artists WHERE len(genre_list) > 0
    UNION ALL
    SELECT dst, first(genre ORDER BY votes DESC, genre), assigned_round + 1
    FROM (
        SELECT dst, genre, assigned_round, sum(weight) AS votes
        FROM assigned
        JOIN collaborator_links ON src = artist_id
        WHERE dst NOT IN (SELECT artist_id FROM recurring.assigned)
        GROUP BY dst, genre, assigned_round
    )
    GROUP BY dst, assigned_round
)
SELECT *
FROM (SELECT DISTINCT artist_id FROM credited_tracks)
LEFT JOIN assigned USING (artist_id)
