SELECT city, year, count(*) AS count
FROM listings
GROUP BY ALL
ORDER BY city NULLS FIRST, year NULLS FIRST
