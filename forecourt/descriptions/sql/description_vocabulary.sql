WITH terms AS (
    SELECT row_no, city, unnest(@words) AS term
    FROM (SELECT row_number() OVER () AS row_no, city, description FROM listings)
)
SELECT term, count(*) AS occurrences, count(DISTINCT row_no) AS num_rows,
    count(DISTINCT city) AS num_cities,
    row_number() OVER (ORDER BY count(*) DESC, term) AS term_rank
FROM terms
GROUP BY term
