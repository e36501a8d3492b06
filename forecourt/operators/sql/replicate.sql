SELECT listing_id, make_name, model_name, year, price FROM listings, range(3)
