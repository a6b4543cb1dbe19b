SELECT decade, sum(explicit)::BIGINT AS total_explicit FROM gold_base GROUP BY decade
