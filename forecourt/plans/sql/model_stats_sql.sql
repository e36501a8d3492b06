SELECT make_name, model_name, count(*) AS count, min(price) AS min_price,
    max(price) AS max_price, avg(price) AS avg_price, @years(';') AS years_list
FROM listings
WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL AND NOT isnan(price)
GROUP BY make_name, model_name
ORDER BY make_name, model_name
