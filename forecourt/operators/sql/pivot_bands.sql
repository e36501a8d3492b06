SELECT city, year,
    nullif(count(*) FILTER (band = 'bassa'), 0) AS num_auto_bassa,
    avg(daysonmarket) FILTER (band = 'bassa') AS avg_days_bassa,
    nullif(count(*) FILTER (band = 'media'), 0) AS num_auto_media,
    avg(daysonmarket) FILTER (band = 'media') AS avg_days_media,
    nullif(count(*) FILTER (band = 'alta'), 0) AS num_auto_alta,
    avg(daysonmarket) FILTER (band = 'alta') AS avg_days_alta
FROM (SELECT *, @band AS band FROM listings)
GROUP BY city, year
