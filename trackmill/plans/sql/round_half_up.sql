-- Going through text gives a double's shortest decimal form rather than its binary value.
SELECT
    id,
    round(duration_minutes::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS duration_minutes,
    coalesce(
        round(TRY_CAST(instrumentalness::VARCHAR AS DECIMAL(38, 20)), 3)::DOUBLE, instrumentalness
    ) AS instrumentalness
FROM gold_base
