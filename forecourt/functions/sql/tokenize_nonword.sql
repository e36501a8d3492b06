SELECT listing_id, array_to_string(regexp_extract_all(lower(description), '\w+'), ' ') AS terms
FROM listings
