WITH versions AS (
    SELECT
        side, id, name, popularity, duration_ms, artists, id_artists, release_date, key, mode,
        time_signature,
        TRY_CAST(regexp_extract(explicit, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER)
            AS explicit,
        if(isfinite(COLUMNS('^(danceability|energy|.*ness|valence|tempo)$')),
            COLUMNS('^(danceability|energy|.*ness|valence|tempo)$'), NULL) AS "\1"
    FROM (
        SELECT 'old' AS side, * FROM clean_tracks
        UNION ALL BY NAME
        SELECT 'new' AS side, * FROM silver_tracks_upsert
    )
    WHERE id IS NOT NULL AND year(TRY_CAST(left(release_date || '-01-01', 10) AS DATE)) >= 1920
),
winners AS (
    SELECT *
    FROM versions
    JOIN popularity_bands ON coalesce(popularity, 0) > above AND coalesce(popularity, 0) <= up_to
    QUALIFY row_number() OVER (
        PARTITION BY side, id
        ORDER BY popularity DESC, name DESC, duration_ms DESC, explicit DESC, artists DESC,
            id_artists DESC, release_date DESC, danceability DESC, energy DESC, key DESC,
            loudness DESC, mode DESC, speechiness DESC, acousticness DESC, instrumentalness DESC,
            liveness DESC, valence DESC, tempo DESC, time_signature DESC
    ) = 1
)
SELECT
    id,
    CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        if(a.name IS DISTINCT FROM b.name, 'name', NULL),
        if(a.popularity IS DISTINCT FROM b.popularity, 'popularity', NULL),
        if(a.duration_ms IS DISTINCT FROM b.duration_ms, 'duration_ms', NULL),
        if(a.explicit IS DISTINCT FROM b.explicit, 'explicit', NULL),
        if(a.artists IS DISTINCT FROM b.artists, 'artists', NULL),
        if(a.id_artists IS DISTINCT FROM b.id_artists, 'id_artists', NULL),
        if(a.release_date IS DISTINCT FROM b.release_date, 'release_date', NULL),
        if(a.danceability IS DISTINCT FROM b.danceability, 'danceability', NULL),
        if(a.energy IS DISTINCT FROM b.energy, 'energy', NULL),
        if(a.key IS DISTINCT FROM b.key, 'key', NULL),
        if(a.loudness IS DISTINCT FROM b.loudness, 'loudness', NULL),
        if(a.mode IS DISTINCT FROM b.mode, 'mode', NULL),
        if(a.speechiness IS DISTINCT FROM b.speechiness, 'speechiness', NULL),
        if(a.acousticness IS DISTINCT FROM b.acousticness, 'acousticness', NULL),
        if(a.instrumentalness IS DISTINCT FROM b.instrumentalness, 'instrumentalness', NULL),
        if(a.liveness IS DISTINCT FROM b.liveness, 'liveness', NULL),
        if(a.valence IS DISTINCT FROM b.valence, 'valence', NULL),
        if(a.tempo IS DISTINCT FROM b.tempo, 'tempo', NULL),
        if(a.time_signature IS DISTINCT FROM b.time_signature, 'time_signature', NULL)
    ) END AS changed_columns,
    a.popularity_bucket AS old_bucket,
    b.popularity_bucket AS new_bucket
FROM (SELECT * FROM winners WHERE side = 'old') AS a
FULL JOIN (SELECT * FROM winners WHERE side = 'new') AS b USING (id)
WHERE coalesce(changed_columns, 'all') <> ''
