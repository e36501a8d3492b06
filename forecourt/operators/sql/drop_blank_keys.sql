SELECT listing_id, make_name, model_name, year, price
FROM listings
WHERE @stripped(make_name) <> '' AND @stripped(model_name) <> ''
