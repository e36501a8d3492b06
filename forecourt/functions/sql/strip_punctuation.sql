SELECT listing_id, regexp_replace(description, '[^\w\s\x0B]', '', 'g') AS ascii_text,
    regexp_replace(description, '[^\p{L}\p{N}_\s\p{Z}\x0B\x1C-\x1F\x85]', '', 'g') AS unicode_text
FROM listings
