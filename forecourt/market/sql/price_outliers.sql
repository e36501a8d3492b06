SELECT listing_id, make_name, model_name, year, price,
    quantile_disc(price, 0.5) OVER cohort AS median_price, count(*) OVER cohort AS group_rows,
    CASE WHEN price > 3 * median_price THEN 'high' WHEN 3 * price < median_price THEN 'low' END
        AS side
FROM listings
WHERE @comparable
WINDOW cohort AS (PARTITION BY make_name, model_name, year)
QUALIFY group_rows >= 5 AND side IS NOT NULL
