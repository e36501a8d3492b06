WITH sizes AS (
    SELECT listing_id, count(*) AS num_rows FROM listings GROUP BY listing_id HAVING count(*) > 1
), versions AS (
    SELECT DISTINCT * FROM listings WHERE listing_id IN (SELECT listing_id FROM sizes)
), per_column AS (
    SELECT id AS listing_id, column_name, count(*) AS versions, count(DISTINCT [v]) AS variants
    FROM (SELECT listing_id AS id, COLUMNS(*)::VARCHAR FROM versions)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    GROUP BY id, column_name
)
SELECT listing_id, num_rows, max(versions) AS num_versions,
    coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (variants > 1), '')
        AS differing_columns
FROM per_column
JOIN sizes USING (listing_id)
JOIN (SELECT column_name, row_number() OVER () AS column_no FROM (DESCRIBE listings))
    USING (column_name)
GROUP BY listing_id, num_rows
