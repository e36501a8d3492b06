SELECT *
FROM (SELECT city, year, @band AS band, count(*) AS count FROM listings GROUP BY ALL)
JOIN @city_top_terms USING (city, year, band)
