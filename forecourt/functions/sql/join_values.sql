SELECT city, @years('|') AS years FROM listings GROUP BY city
