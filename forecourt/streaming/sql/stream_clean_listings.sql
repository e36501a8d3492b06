WITH parsed AS (
    SELECT line_id, nullif(city, '') AS city, make_name, model_name,
        TRY_CAST(@truncated(year) AS INTEGER) AS year, @float(price) AS price,
        @float(horsepower) AS horsepower, @float(engine_displacement) AS engine_displacement
    FROM @line_fields
)
SELECT *
FROM parsed
WHERE make_name <> '' AND model_name <> '' AND year IS NOT NULL
    AND price > 0 AND horsepower > 0 AND engine_displacement > 0
