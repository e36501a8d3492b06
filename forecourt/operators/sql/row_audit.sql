SELECT count(*) AS input_rows, (SELECT count(*) FROM @clean_listings) AS valid_rows,
    count(*) - (SELECT count(*) FROM @clean_listings) AS discarded_rows
FROM raw_listings
