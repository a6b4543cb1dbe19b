SELECT
    file_name,
    line_no,
    fields[list_position(header_names, 'id')] AS id,
    fields[list_position(header_names, 'name')] AS name,
    fields[list_position(header_names, 'popularity')] AS popularity,
    fields[list_position(header_names, 'duration_ms')] AS duration_ms,
    fields[list_position(header_names, 'explicit')] AS explicit,
    fields[list_position(header_names, 'artists')] AS artists,
    fields[list_position(header_names, 'id_artists')] AS id_artists,
    fields[list_position(header_names, 'release_date')] AS release_date,
    fields[list_position(header_names, 'danceability')] AS danceability,
    fields[list_position(header_names, 'energy')] AS energy,
    fields[list_position(header_names, 'key')] AS key,
    fields[list_position(header_names, 'loudness')] AS loudness,
    fields[list_position(header_names, 'mode')] AS mode,
    fields[list_position(header_names, 'speechiness')] AS speechiness,
    fields[list_position(header_names, 'acousticness')] AS acousticness,
    fields[list_position(header_names, 'instrumentalness')] AS instrumentalness,
    fields[list_position(header_names, 'liveness')] AS liveness,
    fields[list_position(header_names, 'valence')] AS valence,
    fields[list_position(header_names, 'tempo')] AS tempo,
    fields[list_position(header_names, 'time_signature')] AS time_signature
FROM classified_track_lines
WHERE line_class = 'record'
