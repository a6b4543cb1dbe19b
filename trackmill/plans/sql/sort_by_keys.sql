SELECT decade, release_date, id FROM gold_base ORDER BY decade, release_date, id NULLS FIRST
