WITH used AS (
    SELECT nullif(city, '') AS city, year, @band AS band, @truncated(daysonmarket) AS days,
        description
    FROM @clean_listings
), counts AS (
    SELECT city, year, band, term, count(*) AS occurrences
    FROM (SELECT city, year, band, unnest(@glued_ascii_words) AS term FROM used)
    GROUP BY ALL
), bands AS (
    SELECT *
    FROM (SELECT city, year, band, count(*) AS n, avg(days) AS days FROM used GROUP BY ALL)
    LEFT JOIN (
        SELECT city, year, band, array_to_string(@ranked_terms[:3], ', ') AS top
        FROM counts GROUP BY city, year, band
    ) USING (city, year, band)
)
SELECT dataset, city, year,
    max(n * copies) FILTER (band = 'bassa') AS num_auto_fascia_bassa,
    max(days) FILTER (band = 'bassa') AS avg_daysonmarket_fascia_bassa,
    max(top) FILTER (band = 'bassa') AS top3_term_fascia_bassa,
    max(n * copies) FILTER (band = 'media') AS num_auto_fascia_media,
    max(days) FILTER (band = 'media') AS avg_daysonmarket_fascia_media,
    max(top) FILTER (band = 'media') AS top3_term_fascia_media,
    max(n * copies) FILTER (band = 'alta') AS num_auto_fascia_alta,
    max(days) FILTER (band = 'alta') AS avg_daysonmarket_fascia_alta,
    max(top) FILTER (band = 'alta') AS top3_term_fascia_alta
FROM bands,
    (VALUES ('cars_full', 1), ('cars_full_x2', 2), ('cars_full_x3', 3), ('cars_full_x5', 5))
        AS sizes(dataset, copies)
GROUP BY dataset, city, year
