SELECT make_name, model_name, count(*) AS num_auto, min(price) AS min_price,
    max(price) AS max_price, avg(price) AS avg_price, @years(';') AS years_list
FROM (
    SELECT make_name, model_name, year, price FROM listings
    UNION ALL
    SELECT make_name, model_name, year, price FROM @events WHERE event_type = 'add'
)
WHERE @comparable
GROUP BY make_name, model_name
