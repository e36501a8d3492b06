WITH terms AS (
    SELECT 'sql' AS preset, @band AS band, unnest(@glued_ascii_words) AS term FROM listings
    UNION ALL SELECT 'hive', @band, unnest(@ascii_words) FROM listings
    UNION ALL SELECT 'core', @band, unnest(@glued_words) FROM listings
    UNION ALL SELECT 'mr', @band, unnest(@words) FROM listings
), counts AS (
    SELECT preset, band, term, count(*) AS occurrences FROM terms GROUP BY ALL
)
SELECT preset, band, sum(occurrences)::BIGINT AS occurrences, count(*) AS distinct_terms,
    array_to_string(@ranked_terms[:10], ' ') AS top_terms
FROM counts
GROUP BY preset, band
