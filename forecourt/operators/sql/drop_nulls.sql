SELECT listing_id, make_name, model_name, year, price
FROM listings
WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL AND NOT isnan(price)
