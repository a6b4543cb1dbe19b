WITH flagged AS (
    SELECT
        *,
        op <> 'delete' AND (
            coalesce(lag(op) OVER track, 'delete') = 'delete'
            OR lag(name) OVER track IS DISTINCT FROM name
            OR lag(popularity) OVER track IS DISTINCT FROM popularity
            OR lag(explicit_flag) OVER track IS DISTINCT FROM explicit_flag
            OR lag(release_date) OVER track IS DISTINCT FROM release_date
        ) AS opens
    FROM accepted_updates
    WINDOW track AS (PARTITION BY id ORDER BY changed_at, update_id)
)
SELECT
    update_id,
    id,
    (count(*) FILTER (opens) OVER track)::INTEGER AS version_no,
    name,
    popularity,
    explicit_flag AS explicit,
    release_date,
    changed_at AS valid_from,
    lead(changed_at) OVER track AS valid_to
FROM flagged
WHERE opens OR op = 'delete'
WINDOW track AS (PARTITION BY id ORDER BY changed_at, update_id)
QUALIFY opens
