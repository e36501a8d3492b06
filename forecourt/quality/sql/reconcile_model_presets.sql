WITH parsed AS (
    SELECT coalesce(make_name, '') AS make, coalesce(model_name, '') AS model, price,
        make <> '' AND model <> '' AND @number(year) IS NOT NULL AS lenient,
        @number_or_nan(price) IS NOT NULL AND @is_integer(year) AS strict
    FROM raw_listings
), accepted AS (
    SELECT 'sql' AS preset, make, model FROM parsed WHERE lenient AND @number(price) IS NOT NULL
    UNION ALL
    SELECT 'hive', make, model FROM parsed WHERE lenient AND regexp_matches(price, '^[0-9]')
    UNION ALL
    SELECT 'core', make, model FROM parsed WHERE strict
    UNION ALL
    SELECT 'mr', upper(@stripped(make)), upper(@stripped(model)) FROM parsed
    WHERE strict AND @stripped(make) <> '' AND @stripped(model) <> ''
)
SELECT preset, count(DISTINCT (make, model)) FILTER (make IS NOT NULL) AS model_groups,
    count(make) AS total_vehicles,
    (SELECT count(*) FROM raw_listings) - count(make) AS discarded_rows
FROM (VALUES ('sql'), ('hive'), ('core'), ('mr')) AS presets(preset)
LEFT JOIN accepted USING (preset)
GROUP BY preset
