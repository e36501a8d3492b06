SELECT city, @band AS band,
    count(*) FILTER (daysonmarket BETWEEN 0 AND 30) AS days_0_30,
    count(*) FILTER (daysonmarket BETWEEN 31 AND 60) AS days_31_60,
    count(*) FILTER (daysonmarket BETWEEN 61 AND 90) AS days_61_90,
    count(*) FILTER (daysonmarket > 90) AS days_over_90,
    count(*) FILTER (daysonmarket IS NULL OR daysonmarket < 0) AS days_unknown,
    coalesce(sum(price) FILTER (daysonmarket > 90), 0) AS value_over_90
FROM listings
WHERE @priced
GROUP BY city, band
