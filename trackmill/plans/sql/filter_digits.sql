SELECT * FROM raw_artists WHERE regexp_full_match(popularity, '\d+')
