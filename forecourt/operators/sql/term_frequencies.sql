SELECT * FROM @city_term_counts
