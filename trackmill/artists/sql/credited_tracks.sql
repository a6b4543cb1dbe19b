WITH quoted AS (
    SELECT *, regexp_extract_all(id_artists, '''([^'']*)''', 1) AS entries FROM unique_tracks
),
listed AS (
    SELECT
        *,
        list_filter(entries, lambda entry, i: entry <> '' AND list_position(entries, entry) = i)
            AS members
    FROM quoted
)
SELECT
    * EXCLUDE (entries, members),
    unnest(members) AS artist_id,
    generate_subscripts(members, 1)::INTEGER AS credit_no
FROM listed
