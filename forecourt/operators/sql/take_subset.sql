SELECT listing_id, make_name, model_name, year, price
FROM listings
ORDER BY ALL NULLS FIRST
LIMIT 10000
