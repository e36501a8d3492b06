SELECT listing_id, upper(@stripped(make_name) || '::' || @stripped(model_name)) AS key
FROM listings
