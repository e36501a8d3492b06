SELECT listing_id, array_to_string(@words, ' ') AS terms FROM listings
