SELECT make_name, model_name, year, count(*) AS num_auto,
    quantile_cont(price, 0.25) AS p25_price, quantile_cont(price, 0.5) AS median_price,
    quantile_cont(price, 0.75) AS p75_price
FROM listings
WHERE @comparable
GROUP BY make_name, model_name, year
