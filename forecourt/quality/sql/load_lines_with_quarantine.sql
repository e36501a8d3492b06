WITH checked AS (
    SELECT *, CASE
        WHEN line = '' THEN 'blank'
        WHEN starts_with(line, 'vin,back_legroom,') THEN 'header'
        WHEN field_count < 66 THEN 'short'
        WHEN @number(price) IS NULL THEN 'bad_price'
        WHEN @integer(year) IS NULL THEN 'bad_year'
        WHEN @integer(daysonmarket) IS NULL THEN 'bad_days'
        WHEN @stripped(make_name) = '' OR @stripped(model_name) = '' THEN 'blank_key'
        ELSE 'ok'
    END AS status
    FROM @line_fields
), loaded AS (
    SELECT line_id, nullif(city, '') AS city, make_name, model_name,
        (@integer(year))::INTEGER AS year, (@number(price))::DOUBLE AS price,
        @integer(daysonmarket) AS daysonmarket
    FROM checked
    WHERE status = 'ok'
)
SELECT * FROM (SELECT line_id, status FROM checked) LEFT JOIN loaded USING (line_id)
