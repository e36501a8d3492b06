SELECT listing_id, make_name AS make, model_name AS model, year, price FROM listings
