SELECT listing_id, lower(description) AS description FROM listings
