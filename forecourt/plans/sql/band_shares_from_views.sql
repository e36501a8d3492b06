SELECT city, year, @band AS band, count(*) AS num_auto, avg(daysonmarket) AS avg_daysonmarket,
    count(*) / sum(count(*)) OVER (PARTITION BY city, year) AS band_share
FROM listings
GROUP BY city, year, band
