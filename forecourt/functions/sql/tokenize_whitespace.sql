SELECT listing_id, array_to_string(@glued_ascii_words, ' ') AS ascii_terms,
    array_to_string(@glued_words, ' ') AS unicode_terms
FROM listings
