WITH used AS (
    SELECT city, year, @band AS band, @words AS terms
    FROM listings
    WHERE city IS NOT NULL AND year IS NOT NULL AND @priced
), common AS (
    SELECT term FROM (SELECT unnest(list_distinct(terms)) AS term FROM used)
    GROUP BY term
    HAVING 10 * count(*) > (SELECT count(*) FROM used)
)
SELECT city, year, band,
    (row_number() OVER (PARTITION BY city, year, band ORDER BY count(*) DESC, term))::INTEGER
        AS term_rank,
    term, count(*) AS occurrences
FROM (SELECT city, year, band, unnest(terms) AS term FROM used)
WHERE length(term) > 1 AND term NOT IN (SELECT term FROM common)
GROUP BY city, year, band, term
QUALIFY term_rank <= 3
