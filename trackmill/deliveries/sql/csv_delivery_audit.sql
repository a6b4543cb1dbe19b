WITH expected AS (
    SELECT [
        'id', 'name', 'popularity', 'duration_ms', 'explicit', 'artists', 'id_artists',
        'release_date', 'danceability', 'energy', 'key', 'loudness', 'mode', 'speechiness',
        'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo', 'time_signature'
    ] AS known
),
files AS (
    SELECT
        file_name,
        count(*) - 1 AS data_lines,
        count(*) FILTER (line_class = 'record') AS records,
        count(*) FILTER (line_class = 'empty') AS empty_lines,
        count(*) FILTER (line_class = 'repeated_header') AS repeated_headers,
        count(*) FILTER (line_class = 'malformed') AS malformed_lines,
        list_distinct(any_value(header_names)) AS present,
        (SELECT known FROM expected) AS known
    FROM classified_track_lines
    GROUP BY file_name
)
SELECT
    * EXCLUDE (present, known),
    coalesce(array_to_string(list_sort([c FOR c IN known IF c NOT IN present]), ','), '')
        AS missing_columns,
    coalesce(array_to_string(list_sort([c FOR c IN present IF c NOT IN known]), ','), '')
        AS unknown_columns
FROM files
