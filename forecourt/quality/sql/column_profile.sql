WITH cells AS (
    SELECT column_name, v, true AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM listings)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT column_name, v, present,
        CASE WHEN column_type IN ('DOUBLE', 'BIGINT', 'INTEGER') THEN v::DOUBLE END AS number,
        CASE WHEN column_type = 'DOUBLE' AND v = '-0.0' THEN '0.0' ELSE v END AS identity
    FROM (DESCRIBE listings) LEFT JOIN cells USING (column_name)
)
SELECT column_name,
    count(*) FILTER (present AND v IS NULL) AS null_count,
    count(*) FILTER (v = '' OR isnan(number)) AS empty_count,
    count(DISTINCT identity) AS distinct_count,
    min(number) FILTER (NOT isnan(number)) AS min_value,
    max(number) FILTER (NOT isnan(number)) AS max_value
FROM typed
GROUP BY column_name
