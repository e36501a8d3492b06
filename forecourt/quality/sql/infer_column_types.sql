WITH names AS (
    SELECT column_name, (row_number() OVER () - 1)::INTEGER AS column_no
    FROM (DESCRIBE raw_listings)
), cells AS (
    SELECT column_name, nullif(trim(cell, ' '), '') AS v
    FROM raw_listings UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT column_name, column_no, count(v) AS value_count,
        count(TRY_CAST(@integer(v) AS INTEGER)) AS int_count,
        count(@integer(v)) AS integer_count,
        count(@number_or_nan(v)) AS number_count,
        count(*) FILTER (lower(v) IN ('true', 'false')) AS boolean_count
    FROM names LEFT JOIN cells USING (column_name)
    GROUP BY column_name, column_no
)
SELECT column_name, column_no,
    CASE value_count
        WHEN 0 THEN 'string'
        WHEN int_count THEN 'int'
        WHEN integer_count THEN 'bigint'
        WHEN number_count THEN 'double'
        WHEN boolean_count THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    value_count, integer_count, number_count, boolean_count
FROM counts
