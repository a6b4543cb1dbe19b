WITH known AS (
    UNPIVOT (SELECT COLUMNS('^(danceability|energy|.*ness|valence|tempo)$') FROM clean_tracks)
    ON COLUMNS(*) INTO NAME feature VALUE x
),
incoming AS (
    UNPIVOT (
        SELECT
            date_trunc('week', received_at)::DATE AS week_start,
            COLUMNS('^(danceability|energy|.*ness|valence|tempo)$')
        FROM accepted_updates
        WHERE op <> 'delete'
    ) ON COLUMNS(* EXCLUDE (week_start)) INTO NAME feature VALUE x
),
pooled AS (
    SELECT week_start, feature, x, true AS is_update FROM incoming
    UNION ALL
    SELECT week_start, feature, x, false
    FROM known
    JOIN (SELECT DISTINCT week_start, feature FROM incoming) USING (feature)
),
shares AS (
    SELECT
        week_start,
        feature,
        count(*) FILTER (NOT is_update) OVER whole AS catalogue_values,
        count(*) FILTER (is_update) OVER whole AS update_values,
        count(*) FILTER (NOT is_update) OVER (whole ORDER BY x) AS catalogue_at_most,
        count(*) FILTER (is_update) OVER (whole ORDER BY x) AS update_at_most
    FROM pooled
    WHERE isfinite(x)
    WINDOW whole AS (PARTITION BY week_start, feature)
)
SELECT
    week_start, feature, catalogue_values, update_values,
    max(abs(catalogue_at_most / catalogue_values - update_at_most / update_values)) AS max_gap
FROM shares
WHERE catalogue_values > 0 AND update_values > 0
GROUP BY ALL
