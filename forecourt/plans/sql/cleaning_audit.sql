WITH faults AS (
    SELECT nullif(make_name, '') AS make,
        coalesce(make_name, '') = '' OR coalesce(model_name, '') = '' AS no_name,
        @number(year) IS NULL AS no_year,
        NOT coalesce(@float(price) > 0, false) AS no_price,
        NOT coalesce(@float(horsepower) > 0, false) AS no_power,
        NOT coalesce(@float(engine_displacement) > 0, false) AS no_engine,
        no_name OR no_year OR no_price OR no_power OR no_engine AS discarded
    FROM raw_listings
)
SELECT make AS make_name, count(*) AS total_rows,
    count(*) FILTER (NOT discarded) AS valid_rows,
    count(*) FILTER (discarded) AS discarded_rows,
    count(*) FILTER (no_name) AS missing_name,
    count(*) FILTER (no_year) AS bad_year,
    count(*) FILTER (no_price) AS bad_price,
    count(*) FILTER (no_power) AS bad_horsepower,
    count(*) FILTER (no_engine) AS bad_displacement
FROM faults
GROUP BY make
