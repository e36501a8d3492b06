WITH spellings AS (
    SELECT make_name, model_name, upper(@stripped(make_name)) AS make_key,
        upper(@stripped(model_name)) AS model_key, count(*) AS num_rows
    FROM listings
    GROUP BY make_name, model_name
)
SELECT *, first_value(make_name) OVER by_rows AS usual_make,
    first_value(model_name) OVER by_rows AS usual_model
FROM spellings
WHERE make_key <> '' AND model_key <> ''
WINDOW by_rows AS (PARTITION BY make_key, model_key ORDER BY num_rows DESC, make_name, model_name)
QUALIFY count(*) OVER (PARTITION BY make_key, model_key) > 1
