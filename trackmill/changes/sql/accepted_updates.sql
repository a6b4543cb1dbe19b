SELECT *
FROM first_track_updates
WHERE op = 'delete' OR regexp_full_match(release_date, '\d{4}(-\d\d){0,2}')
