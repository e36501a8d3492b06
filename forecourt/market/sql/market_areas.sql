WITH RECURSIVE zips AS (
    SELECT left(dealer_zip, 5) AS zip, latitude, longitude,
        (sum(count(*)) OVER (PARTITION BY zip))::BIGINT AS num_rows
    FROM listings
    WHERE dealer_zip IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY zip, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, latitude, longitude) = 1
), links AS (
    SELECT a.zip AS one, b.zip AS other FROM zips a JOIN zips b ON @km <= 25
), reach(zip, member) AS (
    SELECT zip, zip FROM zips
    UNION
    SELECT zip, other FROM reach JOIN links ON one = member
)
SELECT zip, num_rows, area_id, count(*) OVER area AS area_zips,
    (sum(num_rows) OVER area)::BIGINT AS area_rows
FROM zips JOIN (SELECT zip, min(member) AS area_id FROM reach GROUP BY zip) USING (zip)
WINDOW area AS (PARTITION BY area_id)
