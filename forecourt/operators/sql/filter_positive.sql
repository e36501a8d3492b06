SELECT listing_id, price, horsepower, engine_displacement
FROM listings
WHERE price > 0 AND horsepower > 0 AND engine_displacement > 0
