WITH guide AS (
    SELECT make_name, model_name, year, quantile_disc(price, 0.5) AS median_price
    FROM listings
    WHERE @comparable
    GROUP BY make_name, model_name, year
    HAVING count(*) >= 5
)
SELECT event_id, listing_id, make_name, model_name, year, price, median_price
FROM @events JOIN guide USING (make_name, model_name, year)
WHERE event_type <> 'remove' AND @priced AND 5 * price <= 4 * median_price
