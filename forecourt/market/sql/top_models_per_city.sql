SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, make_name, model_name))::INTEGER
        AS model_rank,
    make_name, model_name, count(*) AS num_auto,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS city_share,
    sum(count(*)) OVER (PARTITION BY make_name, model_name) / sum(count(*)) OVER () AS market_share
FROM listings
WHERE city IS NOT NULL AND make_name IS NOT NULL AND model_name IS NOT NULL
GROUP BY city, make_name, model_name
QUALIFY model_rank <= 5
