WITH used AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, listing_id, make_name, model_name, year, price,
        latitude, longitude
    FROM listings
    WHERE @comparable AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), nearby AS (
    SELECT a.row_no, count(*) AS offers, avg(b.price) AS avg_comparable_price
    FROM used a JOIN used b USING (make_name, model_name, year)
    WHERE a.listing_id <> b.listing_id AND @km <= 50
    GROUP BY a.row_no
)
SELECT listing_id, price, coalesce(offers, 0) AS num_comparables, avg_comparable_price
FROM used LEFT JOIN nearby USING (row_no)
