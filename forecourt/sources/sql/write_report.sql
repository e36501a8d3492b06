SELECT 'city,year,count' AS line
UNION ALL
SELECT concat(
    if(regexp_matches(city, '[,"]'), '"' || replace(city, '"', '""') || '"', city),
    ',', year, ',', count(*)
)
FROM listings
GROUP BY city, year
