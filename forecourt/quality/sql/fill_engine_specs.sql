WITH good AS (
    SELECT listing_id, make_name, model_name, year,
        CASE WHEN isfinite(horsepower) AND horsepower > 0 THEN horsepower END AS hp,
        CASE WHEN isfinite(engine_displacement) AND engine_displacement > 0
            THEN engine_displacement END AS cc
    FROM listings
), of_year AS (
    SELECT make_name, model_name, year,
        quantile_disc(hp, 0.5) AS year_hp, quantile_disc(cc, 0.5) AS year_cc
    FROM good GROUP BY ALL
), of_model AS (
    SELECT make_name, model_name,
        quantile_disc(hp, 0.5) AS model_hp, quantile_disc(cc, 0.5) AS model_cc
    FROM good GROUP BY ALL
)
SELECT listing_id, coalesce(hp, year_hp, model_hp) AS horsepower,
    CASE WHEN hp IS NOT NULL THEN 'own' WHEN year_hp IS NOT NULL THEN 'model_year'
        WHEN model_hp IS NOT NULL THEN 'model' ELSE 'none' END AS horsepower_source,
    coalesce(cc, year_cc, model_cc) AS engine_displacement,
    CASE WHEN cc IS NOT NULL THEN 'own' WHEN year_cc IS NOT NULL THEN 'model_year'
        WHEN model_cc IS NOT NULL THEN 'model' ELSE 'none' END AS displacement_source
FROM good
LEFT JOIN of_year USING (make_name, model_name, year)
LEFT JOIN of_model USING (make_name, model_name)
