SELECT listing_id, replace(city, ',', ' ') AS city, replace(sp_name, ',', ' ') AS sp_name
FROM listings
