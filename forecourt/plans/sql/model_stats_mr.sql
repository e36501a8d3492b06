WITH parsed AS (
    SELECT upper(@stripped(make_name)) AS make, upper(@stripped(model_name)) AS model,
        (@number_or_nan(price))::DOUBLE AS price, @integer(year) AS year
    FROM @line_fields
)
SELECT make || '::' || model AS key, count(*) AS count, min(price) AS min_price,
    max(price) AS max_price, printf('%.2f', avg(price))::DOUBLE AS avg_price,
    @years('|') AS years
FROM parsed
WHERE make <> '' AND model <> '' AND price IS NOT NULL AND year IS NOT NULL
GROUP BY key
