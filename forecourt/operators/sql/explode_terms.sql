SELECT * FROM @city_terms
