WITH parsed AS (
    SELECT listing_id, (@number_or_nan(price))::DOUBLE AS price,
        TRY_CAST(@integer(year) AS INTEGER) AS year, @integer(daysonmarket) AS daysonmarket
    FROM raw_listings
)
SELECT * FROM parsed WHERE price IS NOT NULL AND year IS NOT NULL AND daysonmarket IS NOT NULL
