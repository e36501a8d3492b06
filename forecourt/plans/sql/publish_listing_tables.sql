SELECT table_name, year, count(*) * copies AS num_rows,
    count(DISTINCT listing_id) AS num_listings, count(DISTINCT city) AS num_cities
FROM listings, (VALUES ('used_cars_full', 1), ('used_cars_fullx5', 5)) AS sizes(table_name, copies)
WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL
    AND price > 0 AND horsepower > 0 AND engine_displacement > 0
GROUP BY table_name, copies, year
