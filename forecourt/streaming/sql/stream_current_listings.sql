SELECT listing_id, event_id AS last_event_id, event_time AS last_event_time,
    event_type <> 'remove' AS is_active, city, make_name, model_name, year, price
FROM @last_events
