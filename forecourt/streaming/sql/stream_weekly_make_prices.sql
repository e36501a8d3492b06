SELECT (@utc_date(event_time) - days_back::INTEGER)::TIMESTAMP AT TIME ZONE 'UTC' AS window_start,
    make_name, count(*) AS num_events, min(price) AS min_price, max(price) AS max_price,
    avg(price) AS avg_price
FROM (SELECT *, unnest(range(7)) AS days_back FROM @events)
WHERE event_type <> 'remove' AND make_name IS NOT NULL AND @priced
GROUP BY window_start, make_name
