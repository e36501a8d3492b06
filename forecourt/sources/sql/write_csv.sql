SELECT nullif(COLUMNS(*), '') FROM raw_listings
