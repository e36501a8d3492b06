WITH parsed AS (
    SELECT make_name AS make, model_name AS model, (@number_or_nan(price))::DOUBLE AS price,
        @integer(year) AS year
    FROM @line_fields
)
SELECT make, model, count(*) AS count, min(price) AS min_price, max(price) AS max_price,
    printf('%.2f', avg(price))::DOUBLE AS avg_price, @years('|') AS years
FROM parsed
WHERE price IS NOT NULL AND year IS NOT NULL
GROUP BY make, model
