WITH checked AS (
    SELECT file_name, line = '' AS is_blank, starts_with(line, 'vin,back_legroom,') AS is_header,
        NOT is_blank AND NOT is_header AS is_record,
        @number_or_nan(price) IS NOT NULL AND @is_integer(year) AS for_models,
        for_models AND @is_integer(daysonmarket) AS for_cities
    FROM @line_fields
)
SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (is_header) AS header_lines,
    count(*) FILTER (is_record AND for_models) AS model_valid,
    count(*) FILTER (is_record AND NOT for_models) AS model_discarded,
    count(*) FILTER (is_record AND for_cities) AS city_valid,
    count(*) FILTER (is_record AND NOT for_cities) AS city_discarded
FROM checked
GROUP BY file_name
