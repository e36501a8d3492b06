WITH used AS (
    SELECT price, daysonmarket, description,
        price / avg(price) OVER (PARTITION BY make_name, model_name, year) AS ratio
    FROM listings
    WHERE @comparable
)
SELECT term, count(*) AS num_rows, avg(price) AS avg_price, avg(ratio) AS avg_price_ratio,
    avg(daysonmarket) AS avg_days
FROM (SELECT price, ratio, daysonmarket, unnest(list_distinct(@words)) AS term FROM used)
GROUP BY term
HAVING count(*) >= 20
