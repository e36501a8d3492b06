SELECT make_name, model_name, year, count(*) AS num_auto, avg(price) AS avg_price,
    lag(year) OVER by_year AS previous_year, year - lag(year) OVER by_year - 1 AS missing_years,
    avg(price) / lag(avg(price)) OVER by_year AS price_ratio
FROM listings
WHERE @comparable
GROUP BY make_name, model_name, year
WINDOW by_year AS (PARTITION BY make_name, model_name ORDER BY year)
