WITH parsed AS (
    SELECT @left_stripped(city) AS city, year, (@number_or_nan(price))::DOUBLE AS price,
        @integer(daysonmarket) AS days, description
    FROM @line_fields
    WHERE field_count >= 66
), used AS (
    SELECT *, @band AS band FROM parsed WHERE city <> '' AND price IS NOT NULL AND days IS NOT NULL
), counts AS (
    SELECT city, year, band, term, count(*) AS occurrences
    FROM (SELECT city, year, band, unnest(@words) AS term FROM used)
    GROUP BY ALL
), bands AS (
    SELECT city, year, band, n, printf('%.1f', days)::DOUBLE AS days, top
    FROM (SELECT city, year, band, count(*) AS n, avg(days) AS days FROM used GROUP BY ALL)
    LEFT JOIN (
        SELECT city, year, band, array_to_string(@ranked_terms[:3], ' ') AS top
        FROM counts GROUP BY city, year, band
    ) USING (city, year, band)
)
SELECT city, year,
    coalesce(max(n) FILTER (band = 'bassa'), 0) AS num_auto_bassa,
    coalesce(max(days) FILTER (band = 'bassa'), 0) AS avg_days_bassa,
    coalesce(max(top) FILTER (band = 'bassa'), '') AS top3_term_bassa,
    coalesce(max(n) FILTER (band = 'media'), 0) AS num_auto_media,
    coalesce(max(days) FILTER (band = 'media'), 0) AS avg_days_media,
    coalesce(max(top) FILTER (band = 'media'), '') AS top3_term_media,
    coalesce(max(n) FILTER (band = 'alta'), 0) AS num_auto_alta,
    coalesce(max(days) FILTER (band = 'alta'), 0) AS avg_days_alta,
    coalesce(max(top) FILTER (band = 'alta'), '') AS top3_term_alta
FROM bands
GROUP BY city, year
ORDER BY city, year
