WITH flagged AS (
    SELECT *, published_at > event_time + INTERVAL 48 HOUR AS is_late FROM @events
)
SELECT @utc_date(event_time) AS event_date, event_type,
    count(*) FILTER (NOT is_late) AS on_time_events, count(*) FILTER (is_late) AS late_events,
    avg(price) FILTER (NOT is_late AND @priced) AS avg_price
FROM flagged
GROUP BY event_date, event_type
