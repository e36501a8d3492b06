SELECT * FROM @city_top_terms
