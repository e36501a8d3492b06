WITH opening AS (
    SELECT listing_id, city, price FROM listings WHERE @priced
    QUALIFY row_number() OVER (
        PARTITION BY listing_id ORDER BY daysonmarket DESC NULLS LAST, price, city NULLS LAST) = 1
), closing AS (
    SELECT * FROM opening ANTI JOIN listing_feed USING (listing_id)
    UNION ALL
    SELECT listing_id, city, price FROM @last_events WHERE event_type <> 'remove' AND @priced
), staying AS (
    SELECT a.city AS old_city, b.city AS new_city, a.price AS old_price, b.price AS new_price,
        a.city IS DISTINCT FROM b.city AS moved
    FROM opening a JOIN closing b USING (listing_id)
), entries AS (
    SELECT city, 'opening' AS movement, price AS amount FROM opening
    UNION ALL SELECT city, 'closing', price FROM closing
    UNION ALL SELECT city, 'added', price FROM closing ANTI JOIN opening USING (listing_id)
    UNION ALL SELECT city, 'removed', -price FROM opening ANTI JOIN closing USING (listing_id)
    UNION ALL SELECT old_city, 'moved_out', -old_price FROM staying WHERE moved
    UNION ALL SELECT new_city, 'moved_in', new_price FROM staying WHERE moved
    UNION ALL
    SELECT new_city, if(new_price > old_price, 'raised', 'lowered'), new_price - old_price
    FROM staying WHERE NOT moved AND new_price <> old_price
)
SELECT city, movement, count(*) AS num_auto, sum(amount) AS amount FROM entries GROUP BY ALL
