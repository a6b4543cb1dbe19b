SELECT
    *,
    [entry FOR entry IN regexp_extract_all(lower(genres), '''([^'']*)''', 1) IF entry <> '']
        AS genre_list
FROM clean_artists
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY popularity DESC, followers DESC, genres DESC, name DESC
) = 1
