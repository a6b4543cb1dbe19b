WITH earlier AS (
    SELECT *
    FROM accepted_updates
    WHERE received_at < TIMESTAMP '2026-02-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
),
states AS (
    SELECT clean_tracks.*, true AS is_before FROM clean_tracks ANTI JOIN earlier USING (id)
    UNION ALL BY NAME
    SELECT
        * EXCLUDE (update_id, changed_at, received_at, op, explicit_flag, lead_id),
        true AS is_before
    FROM earlier
    WHERE op <> 'delete'
    UNION ALL BY NAME
    SELECT * EXCLUDE (last_update_id), false AS is_before FROM silver_tracks_upsert
),
copies AS (
    SELECT
        * EXCLUDE (is_before),
        count(*) FILTER (is_before) AS copies_before,
        count(*) FILTER (NOT is_before) AS copies_after
    FROM states
    GROUP BY ALL
)
SELECT
    year(TRY_CAST(left(release_date || '-01-01', 10) AS DATE))::INTEGER AS release_year,
    sum(copies_before)::BIGINT AS rows_before,
    sum(copies_after)::BIGINT AS rows_after,
    bool_or(copies_before <> copies_after) AS rewritten
FROM copies
WHERE release_year >= 1920
GROUP BY 1
