SELECT listing_id, vin, sp_id, city, make_name, model_name, year, price, mileage, horsepower,
    engine_displacement, daysonmarket, description, 'feed' AS origin, event_id AS last_event_id
FROM @last_events
WHERE event_type <> 'remove'
UNION ALL
SELECT listing_id, vin, sp_id, city, make_name, model_name, year, price, mileage, horsepower,
    engine_displacement, daysonmarket, description, 'crawl', NULL
FROM listings
WHERE listing_id NOT IN (SELECT listing_id FROM listing_feed)
