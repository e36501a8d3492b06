SELECT city, year,
    count(*) FILTER (band = 'bassa') AS num_auto_bassa,
    coalesce(avg(daysonmarket) FILTER (band = 'bassa'), 0) AS avg_days_bassa,
    count(*) FILTER (band = 'media') AS num_auto_media,
    coalesce(avg(daysonmarket) FILTER (band = 'media'), 0) AS avg_days_media,
    count(*) FILTER (band = 'alta') AS num_auto_alta,
    coalesce(avg(daysonmarket) FILTER (band = 'alta'), 0) AS avg_days_alta
FROM (SELECT *, @band AS band FROM listings)
GROUP BY city, year
