WITH dated AS (
    SELECT *, @utc_date(event_time) AS event_date FROM listing_feed
), days AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
        AS stock_date
    FROM dated
), latest AS (
    SELECT stock_date, listing_id, event_type, price
    FROM days JOIN dated ON event_date <= stock_date
    QUALIFY row_number() OVER (
        PARTITION BY stock_date, listing_id ORDER BY event_time DESC, event_id DESC
    ) = 1
), stock AS (
    SELECT stock_date, price FROM latest WHERE event_type <> 'remove'
    UNION ALL
    SELECT stock_date, price
    FROM (SELECT stock_date, listing_id, price FROM days, listings)
    ANTI JOIN latest USING (stock_date, listing_id)
)
SELECT stock_date, band, count(price) AS num_auto, avg(price) AS avg_price
FROM (SELECT stock_date, unnest(['bassa', 'media', 'alta']) AS band FROM days)
LEFT JOIN (SELECT *, @band AS band FROM stock WHERE @priced) USING (stock_date, band)
GROUP BY stock_date, band
