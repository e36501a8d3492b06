WITH turns AS (
    SELECT listing_id, event_id, event_time, event_type = 'remove' AS removes, price,
        NOT removes AND coalesce(
            lag(event_type) OVER in_order = 'remove' OR lag(price) OVER in_order <> price, true
        ) AS opens
    FROM @events
    WHERE event_type = 'remove' OR @priced
    WINDOW in_order AS (PARTITION BY listing_id ORDER BY event_time, event_id)
    QUALIFY opens OR removes
)
SELECT listing_id, (count(*) FILTER (opens) OVER in_order)::INTEGER AS version_no, price,
    event_time AS valid_from, lead(event_time) OVER in_order AS valid_to,
    lead(if(removes, 'removed', 'repriced')) OVER in_order AS end_reason
FROM turns
WINDOW in_order AS (PARTITION BY listing_id ORDER BY event_time, event_id)
QUALIFY opens
