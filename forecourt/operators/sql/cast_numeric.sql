SELECT listing_id, @float(price) AS price, @float(horsepower) AS horsepower,
    @float(engine_displacement) AS engine_displacement,
    TRY_CAST(@truncated(year) AS INTEGER) AS year
FROM raw_listings
