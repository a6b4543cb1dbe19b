SELECT
    id,
    update_id AS last_update_id,
    changed_at,
    op = 'delete' AS is_deleted,
    if(is_deleted, NULL, name) AS name,
    if(is_deleted, NULL, popularity) AS popularity,
    if(is_deleted, NULL, explicit_flag) AS explicit,
    if(is_deleted, NULL, release_date) AS release_date
FROM accepted_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
