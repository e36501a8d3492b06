SELECT concat_ws(chr(9), make_name, model_name, count(*), @years(';')) AS line
FROM listings
WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL AND NOT isnan(price)
GROUP BY make_name, model_name
