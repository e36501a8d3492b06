SELECT a.event_id AS add_event_id, a.listing_id, a.event_time AS added_at,
    min(r.event_time) AS removed_at,
    (epoch_us(removed_at) - epoch_us(added_at)) / 3600e6 AS hours_listed
FROM listing_feed a
LEFT JOIN listing_feed r
    ON r.listing_id = a.listing_id AND r.event_type = 'remove'
    AND r.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 720 HOUR
WHERE a.event_type = 'add'
GROUP BY a.event_id, a.listing_id, a.event_time
