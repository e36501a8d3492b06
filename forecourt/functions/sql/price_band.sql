SELECT listing_id, price, @band AS band FROM listings
