SELECT make_name, model_name, min(price) AS min_price, max(price) AS max_price
FROM listings
WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL AND NOT isnan(price)
GROUP BY ALL
