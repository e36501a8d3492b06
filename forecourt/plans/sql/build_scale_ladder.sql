SELECT dataset, least((SELECT count(*) FROM @clean_listings), at_most) * copies AS row_count
FROM (VALUES
    ('cars_10k', 10000, 1), ('cars_100k', 100000, 1), ('cars_500k', 500000, 1),
    ('cars_1M', 1000000, 1), ('cars_full', NULL, 1), ('cars_full_x2', NULL, 2),
    ('cars_full_x3', NULL, 3), ('cars_full_x5', NULL, 5)
) AS sizes(dataset, at_most, copies)
