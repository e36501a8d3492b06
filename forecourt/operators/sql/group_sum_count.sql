SELECT city, year, @band AS band, sum(daysonmarket)::BIGINT AS days_sum,
    count(daysonmarket) AS days_count
FROM listings
GROUP BY ALL
