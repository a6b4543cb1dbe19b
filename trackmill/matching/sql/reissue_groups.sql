WITH titled AS (
    SELECT
        id, artist_id, duration_ms, release_year,
        regexp_replace(name, '(?s)( - | \().*', '') AS without_edition,
        trim(regexp_replace(lower(without_edition), ' +', ' ', 'g'), ' ') AS title
    FROM credited_tracks
    WHERE credit_no = 1 AND duration_ms > 0 AND title <> ''
),
gapped AS (
    SELECT *, duration_ms - lag(duration_ms) OVER song AS gap
    FROM titled
    WINDOW song AS (PARTITION BY artist_id, title ORDER BY duration_ms)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 2000) OVER song AS recording_no
    FROM gapped
    WINDOW song AS (PARTITION BY artist_id, title ORDER BY duration_ms)
)
SELECT
    id,
    first_value(id) OVER (recording ORDER BY release_year, id) AS original_id,
    count(*) OVER recording AS group_size,
    release_year - min(release_year) OVER recording AS years_after
FROM numbered
WINDOW recording AS (PARTITION BY artist_id, title, recording_no)
QUALIFY group_size > 1
