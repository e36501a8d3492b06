WITH first_additions AS (
    SELECT * FROM @events WHERE event_type = 'add'
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY event_time, event_id) = 1
), followed AS (
    SELECT make_name, @band AS band, event_time AS added_at, (
        SELECT min(r.event_time) FROM listing_feed r
        WHERE r.listing_id = a.listing_id AND r.event_type = 'remove'
            AND (r.event_time, r.event_id) > (a.event_time, a.event_id)) AS removed_at,
        (SELECT max(event_time) FROM listing_feed) AS feed_end
    FROM first_additions a WHERE @priced
), exits AS (
    SELECT make_name, band,
        ((epoch_us(coalesce(removed_at, feed_end)) - epoch_us(added_at)) // 86400000000)::INTEGER
            AS days_listed,
        count(removed_at) AS removed, count(*) - count(removed_at) AS censored
    FROM followed GROUP BY ALL
), risks AS (
    SELECT make_name, band, days_listed, sum(removed + censored)
        OVER (PARTITION BY make_name, band ORDER BY days_listed DESC)::BIGINT AS at_risk,
        removed, censored
    FROM exits
)
SELECT *, product(1 - removed / at_risk)
    OVER (PARTITION BY make_name, band ORDER BY days_listed) AS still_listed
FROM risks
