WITH heads AS (
    SELECT
        file_name,
        min(line_no) AS line_no,
        regexp_replace(arg_min(line_text, line_no), '^\x{FEFF}', '') AS text
    FROM artist_csv_lines
    GROUP BY file_name
),
body AS (
    SELECT
        line.*,
        coalesce(sum(len(regexp_extract_all(line_text, '"'))) OVER (
            PARTITION BY file_name ORDER BY line.line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) AS earlier_quotes
    FROM artist_csv_lines AS line
    JOIN heads USING (file_name)
    WHERE line.line_no > heads.line_no
),
units AS (
    SELECT
        file_name,
        first_line AS line_no,
        count(*) AS line_count,
        string_agg(line_text, chr(10) ORDER BY placed.line_no) AS text
    FROM (
        SELECT *, max(line_no) FILTER (earlier_quotes & 1 = 0)
            OVER (PARTITION BY file_name ORDER BY line_no) AS first_line
        FROM body
    ) AS placed
    GROUP BY file_name, first_line
),
split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(',' || text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || text, ',("([^"]|"")*"|[^",]*)', 1)
        ] END AS fields
    FROM (SELECT * FROM units UNION ALL BY NAME SELECT * FROM heads)
)
SELECT
    unit.file_name,
    unit.line_no,
    unit.line_count,
    coalesce(len(unit.fields) = len(head.fields), false) AS well_formed,
    if(well_formed, unit.fields[list_position(head.fields, 'id')], NULL) AS id,
    if(well_formed, unit.fields[list_position(head.fields, 'followers')], NULL) AS followers,
    if(well_formed, unit.fields[list_position(head.fields, 'genres')], NULL) AS genres,
    if(well_formed, unit.fields[list_position(head.fields, 'name')], NULL) AS name,
    if(well_formed, unit.fields[list_position(head.fields, 'popularity')], NULL) AS popularity
FROM split AS unit
JOIN split AS head ON head.file_name = unit.file_name AND head.line_count IS NULL
WHERE unit.text NOT IN ('', head.text)
