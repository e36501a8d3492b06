WITH parsed AS (
    SELECT city, year, price, TRY_CAST(@truncated(year) AS INTEGER)::VARCHAR AS cut_year,
        TRY_CAST(@integer(year) AS INTEGER)::VARCHAR AS strict_year,
        @number_or_nan(price) IS NOT NULL AND @integer(daysonmarket) IS NOT NULL AS strict
    FROM raw_listings
), accepted AS (
    SELECT 'sql' AS preset, [nullif(city, ''), cut_year] AS city_year FROM parsed
    UNION ALL
    SELECT 'hive', [city, cut_year] FROM parsed
    WHERE city <> '' AND cut_year IS NOT NULL AND price <> ''
    UNION ALL
    SELECT 'core', [coalesce(city, ''), strict_year] FROM parsed
    WHERE strict AND strict_year IS NOT NULL
    UNION ALL
    SELECT 'mr', [@left_stripped(city), year] FROM parsed
    WHERE strict AND @left_stripped(city) <> '' AND year IS NOT NULL
)
SELECT preset, count(DISTINCT city_year) AS city_years, count(city_year) AS total_vehicles,
    (SELECT count(*) FROM raw_listings) - count(city_year) AS discarded_rows
FROM (VALUES ('sql'), ('hive'), ('core'), ('mr')) AS presets(preset)
LEFT JOIN accepted USING (preset)
GROUP BY preset
