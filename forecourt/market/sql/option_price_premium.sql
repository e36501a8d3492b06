WITH used AS (
    SELECT body_type, major_options, count(*) OVER (PARTITION BY body_type) AS of_body_type,
        price / avg(price) OVER (PARTITION BY make_name, model_name, year) AS ratio
    FROM listings
    WHERE @comparable
)
SELECT body_type, option_name, count(*) AS num_rows, count(*) / of_body_type AS option_share,
    avg(ratio) AS avg_price_ratio
FROM (SELECT body_type, of_body_type, ratio, unnest(@options) AS option_name FROM used)
GROUP BY body_type, of_body_type, option_name
