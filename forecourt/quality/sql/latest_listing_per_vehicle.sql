WITH used AS (
    SELECT vin, listing_id, @listed_on AS listed_on, daysonmarket,
        CASE WHEN NOT isnan(price) THEN price END AS price
    FROM listings
    WHERE length(vin) = 17
)
SELECT *, count(*) OVER (PARTITION BY vin) AS num_rows,
    count(DISTINCT listing_id) OVER (PARTITION BY vin) AS num_listings
FROM used
QUALIFY row_number() OVER (
    PARTITION BY vin
    ORDER BY listed_on DESC NULLS LAST, listing_id DESC, daysonmarket DESC NULLS LAST,
        price NULLS LAST
) = 1
