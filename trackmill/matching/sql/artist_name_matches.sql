-- A pattern is a name with one character, or the place between two, left open.
WITH named AS (
    SELECT id, name, trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS plain
    FROM unique_artists
    WHERE length(plain) >= 5
),
patterns AS (
    SELECT *, plain[:kept] AS head, unnest([plain[kept + 1:], plain[kept + 2:]]) AS tail
    FROM (SELECT *, unnest(range(length(plain) + 1)) AS kept FROM named)
)
SELECT DISTINCT
    a.id AS artist_a,
    b.id AS artist_b,
    a.name AS name_a,
    b.name AS name_b,
    (a.plain <> b.plain)::INTEGER AS edit_distance
FROM patterns AS a
JOIN patterns AS b USING (head, tail)
WHERE a.id < b.id
