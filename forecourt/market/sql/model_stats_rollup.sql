SELECT CASE grouping(make_name, model_name, year)
        WHEN 0 THEN 'year' WHEN 1 THEN 'model' WHEN 3 THEN 'make' ELSE 'all'
    END AS level_name,
    make_name, model_name, year, count(*) AS num_auto, min(price) AS min_price,
    max(price) AS max_price, avg(price) AS avg_price, count(DISTINCT year) AS num_years
FROM listings
WHERE @comparable
GROUP BY ROLLUP (make_name, model_name, year)
HAVING count(*) > 0
