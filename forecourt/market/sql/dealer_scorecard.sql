WITH used AS (
    SELECT *, avg(price) OVER (PARTITION BY make_name, model_name, year) AS market_price,
        count(sp_name) OVER (PARTITION BY sp_id, sp_name) AS name_rows
    FROM listings
    WHERE @comparable
)
SELECT sp_id, first(sp_name ORDER BY name_rows DESC, sp_name) AS sp_name, count(*) AS num_auto,
    count(DISTINCT make_name) AS num_makes, sum(price) AS stock_value,
    sum(price) / sum(market_price) AS price_index, avg(daysonmarket) AS avg_days,
    avg(has_accidents::INTEGER) AS accident_share
FROM used
WHERE sp_id IS NOT NULL
GROUP BY sp_id
