SELECT make_name, model_name, count(*) AS num_auto, min(price) AS min_price,
    max(price) AS max_price, avg(price) AS avg_price, @years(';') AS years_list,
    max(event_time) AS last_added_at
FROM @events
WHERE event_type = 'add' AND @comparable
GROUP BY make_name, model_name
