WITH offers AS (
    SELECT vin, listing_id, min(@listed_on) AS listed_on, min(price) FILTER (@priced) AS price,
        max(mileage) FILTER (isfinite(mileage)) AS mileage
    FROM listings
    WHERE length(vin) = 17 AND @listed_on IS NOT NULL
    GROUP BY vin, listing_id
)
SELECT vin, listing_id, lag(listing_id) OVER by_date AS previous_listing_id,
    (listed_on - lag(listed_on) OVER by_date)::INTEGER AS days_between,
    price, lag(price) OVER by_date AS previous_price,
    mileage - lag(mileage) OVER by_date AS mileage_change,
    coalesce(mileage_change < 0, false) AS mileage_fell
FROM offers
WINDOW by_date AS (PARTITION BY vin ORDER BY listed_on, listing_id)
QUALIFY previous_listing_id IS NOT NULL
