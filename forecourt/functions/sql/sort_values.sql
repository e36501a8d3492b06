SELECT listing_id, array_to_string(list_sort(@options), '|') AS options FROM listings
