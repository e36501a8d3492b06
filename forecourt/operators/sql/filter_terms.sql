SELECT band, term, count(*) AS occurrences FROM @city_terms WHERE length(term) >= 2 GROUP BY ALL
