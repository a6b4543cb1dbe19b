WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM track_csv_lines
),
split AS (
    SELECT
        file_name, line_no, is_header,
        if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text,
        CASE WHEN regexp_full_match(',' || text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || text, ',("([^"]|"")*"|[^",]*)', 1)
        ] END AS fields
    FROM marked
)
SELECT
    line.file_name,
    line.line_no,
    line.fields,
    coalesce(head.fields, []) AS header_names,
    CASE
        WHEN line.is_header THEN 'header'
        WHEN line.text = '' THEN 'empty'
        WHEN line.text = head.text THEN 'repeated_header'
        WHEN len(line.fields) = len(head.fields) THEN 'record'
        ELSE 'malformed'
    END AS line_class
FROM split AS line
JOIN split AS head ON head.file_name = line.file_name AND head.is_header
