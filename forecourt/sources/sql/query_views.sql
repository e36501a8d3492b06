SELECT make_name, count(*) AS crawled_rows,
    (SELECT count(*) FROM @events e WHERE e.event_type = 'add' AND e.make_name = l.make_name)
        AS additions
FROM listings l
GROUP BY make_name
