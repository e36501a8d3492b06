WITH used AS (
    SELECT make_name, model_name, (@number(price))::FLOAT AS price,
        TRY_CAST(@truncated(year) AS INTEGER) AS year
    FROM raw_listings
    WHERE make_name <> '' AND model_name <> '' AND regexp_matches(raw_listings.price, '^[0-9]')
)
SELECT make_name, model_name, count(*) AS num_auto, min(price) AS min_price,
    max(price) AS max_price,
    coalesce(round(TRY_CAST(avg(price::DOUBLE)::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE,
        avg(price::DOUBLE)) AS avg_price,
    @years(',') AS years_present
FROM used
WHERE year IS NOT NULL
GROUP BY make_name, model_name
ORDER BY make_name, model_name
