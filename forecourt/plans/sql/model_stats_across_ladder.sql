SELECT dataset, make_name, model_name, count(*) * copies AS count,
    min(price)::DOUBLE AS min_price, max(price)::DOUBLE AS max_price,
    avg(price::DOUBLE) AS avg_price, @years(';') AS years_list
FROM @clean_listings,
    (VALUES ('cars_full', 1), ('cars_full_x2', 2), ('cars_full_x3', 3), ('cars_full_x5', 5))
        AS sizes(dataset, copies)
WHERE NOT isnan(price)
GROUP BY dataset, copies, make_name, model_name
