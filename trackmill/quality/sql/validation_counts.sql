SELECT *, raw_rows - valid_rows AS removed_rows
FROM (VALUES
    ('raw_tracks', (SELECT count(*) FROM raw_tracks), (SELECT count(*) FROM clean_tracks)),
    ('raw_artists', (SELECT count(*) FROM raw_artists), (SELECT count(*) FROM clean_artists))
) AS counts (source_table, raw_rows, valid_rows)
