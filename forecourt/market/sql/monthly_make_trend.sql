WITH used AS (
    SELECT make_name, date_trunc('month', @listed_on)::DATE AS active, price
    FROM listings
    WHERE make_name IS NOT NULL AND @priced AND active IS NOT NULL
), months AS (
    SELECT make_name,
        unnest(generate_series(min(active), max(active), INTERVAL 1 MONTH))::DATE AS listed_month
    FROM used
    GROUP BY make_name
)
SELECT make_name, listed_month,
    count(*) FILTER (active = listed_month) AS num_auto,
    avg(price) FILTER (active = listed_month) AS avg_price,
    avg(price) FILTER (active >= listed_month - INTERVAL 2 MONTH) AS avg_price_3m,
    count(*) AS running_auto
FROM months JOIN used USING (make_name)
WHERE active <= listed_month
GROUP BY make_name, listed_month
