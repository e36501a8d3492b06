WITH stock AS (
    SELECT city, year, price, daysonmarket, description
    FROM @last_events
    WHERE event_type <> 'remove'
    UNION ALL
    SELECT city, year, price, daysonmarket, description
    FROM listings
    WHERE listing_id NOT IN (SELECT listing_id FROM listing_feed)
), used AS (
    SELECT *, @band AS band FROM stock WHERE city IS NOT NULL AND year IS NOT NULL AND @priced
), counts AS (
    SELECT city, year, band, term, count(*) AS occurrences
    FROM (SELECT city, year, band, unnest(@words) AS term FROM used)
    GROUP BY ALL
)
SELECT city, year, band, count(*) AS num_auto, avg(daysonmarket) AS avg_days,
    coalesce(top, '') AS top3_terms
FROM used
LEFT JOIN (
    SELECT city, year, band, array_to_string(@ranked_terms[:3], ' ') AS top
    FROM counts GROUP BY city, year, band
) USING (city, year, band)
GROUP BY city, year, band, top
