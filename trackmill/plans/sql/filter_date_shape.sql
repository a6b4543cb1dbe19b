SELECT * FROM raw_tracks WHERE regexp_full_match(release_date, '\d{4}(-\d\d){0,2}')
