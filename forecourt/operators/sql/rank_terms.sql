SELECT band, term, count(*) AS occurrences,
    row_number() OVER (PARTITION BY band ORDER BY count(*) DESC, term) AS term_rank
FROM @city_terms
GROUP BY band, term
