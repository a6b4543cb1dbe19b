SELECT
    update_id, changed_at, received_at, op, id, name, explicit, artists, id_artists, release_date,
    TRY_CAST(regexp_extract(
        COLUMNS('^(popularity|duration_ms|key|mode|time_signature)$'),
        '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER) AS "\1",
    TRY_CAST(regexp_extract(
        COLUMNS('^(danceability|energy|.*ness|valence|tempo)$'),
        '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)[[:space:]]*$',
        1, 'i') AS DOUBLE) AS "\1",
    TRY_CAST(regexp_extract(explicit, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER)
        AS explicit_flag,
    [entry FOR entry IN regexp_extract_all(id_artists, '''([^'']*)''', 1) IF entry <> ''][1]
        AS lead_id
FROM track_updates
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1
