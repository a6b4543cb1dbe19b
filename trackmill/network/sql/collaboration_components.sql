WITH RECURSIVE labels (artist_id, component_id) USING KEY (artist_id) AS (
    SELECT DISTINCT artist_id, artist_id FROM credited_tracks
    UNION ALL
    SELECT link.dst, min(offer.component_id)
    FROM labels AS offer
    JOIN collaborator_links AS link ON link.src = offer.artist_id
    JOIN recurring.labels AS held ON held.artist_id = link.dst
    WHERE offer.component_id < held.component_id
    GROUP BY link.dst
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
