SELECT listing_id, upper(@stripped(make_name)) AS make, upper(@stripped(model_name)) AS model
FROM listings
