SELECT *,
    (row_number() OVER (PARTITION BY city, year, band ORDER BY occurrences DESC, term))::INTEGER
        AS term_rank
FROM @city_term_counts
QUALIFY term_rank <= 3
