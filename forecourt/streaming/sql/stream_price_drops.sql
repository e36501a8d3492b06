SELECT event_id, listing_id, event_time, price,
    lag(price) OVER (PARTITION BY listing_id ORDER BY event_time, event_id) AS previous_price
FROM @events
WHERE event_type <> 'remove' AND @priced
QUALIFY 20 * price <= 19 * previous_price
