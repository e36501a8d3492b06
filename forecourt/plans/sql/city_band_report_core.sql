WITH parsed AS (
    SELECT city, TRY_CAST(@integer(year) AS INTEGER) AS year,
        (@number_or_nan(price))::DOUBLE AS price, @integer(daysonmarket) AS days, description
    FROM @line_fields
), used AS (
    SELECT *, @band AS band FROM parsed
    WHERE year IS NOT NULL AND price IS NOT NULL AND days IS NOT NULL
), counts AS (
    SELECT city, year, band, term, count(*) AS occurrences
    FROM (SELECT city, year, band, unnest(@glued_words) AS term FROM used)
    GROUP BY ALL
), bands AS (
    SELECT city, year, band, n, printf('%.2f', days)::DOUBLE AS days, top
    FROM (SELECT city, year, band, count(*) AS n, avg(days) AS days FROM used GROUP BY ALL)
    JOIN (
        SELECT city, year, band, array_to_string(@ranked_terms[:3], '  ') AS top
        FROM counts GROUP BY city, year, band
    ) USING (city, year, band)
)
SELECT city, year,
    max(n) FILTER (band = 'bassa') AS num_auto_fascia_bassa,
    max(days) FILTER (band = 'bassa') AS avg_days_fascia_bassa,
    max(top) FILTER (band = 'bassa') AS top3_term_fascia_bassa,
    max(n) FILTER (band = 'media') AS num_auto_fascia_media,
    max(days) FILTER (band = 'media') AS avg_days_fascia_media,
    max(top) FILTER (band = 'media') AS top3_term_fascia_media,
    max(n) FILTER (band = 'alta') AS num_auto_fascia_alta,
    max(days) FILTER (band = 'alta') AS avg_days_fascia_alta,
    max(top) FILTER (band = 'alta') AS top3_term_fascia_alta
FROM bands
GROUP BY city, year
