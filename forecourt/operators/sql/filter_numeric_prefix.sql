SELECT listing_id, make_name, model_name, year, price
FROM raw_listings
WHERE regexp_matches(price, '^[0-9]')
