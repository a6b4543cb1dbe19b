WITH conflicts AS (
    SELECT id, column_name
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_tracks WHERE id IS NOT NULL)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    GROUP BY id, column_name
    HAVING count(DISTINCT [text]) > 1
)
SELECT column_name, count(*) AS conflicting_ids, min(id) AS example_id
FROM conflicts
GROUP BY column_name
