WITH used AS (
    SELECT make_name, @band AS band, @words AS terms
    FROM listings
    WHERE make_name IS NOT NULL AND @priced
), phrases AS (
    SELECT make_name, band,
        unnest(list_transform(range(1, len(terms)), lambda n: terms[n] || ' ' || terms[n + 1]))
            AS phrase
    FROM used
)
SELECT make_name, band,
    (row_number() OVER (PARTITION BY make_name, band ORDER BY count(*) DESC, phrase))::INTEGER
        AS phrase_rank,
    phrase, count(*) AS occurrences
FROM phrases
GROUP BY make_name, band, phrase
QUALIFY phrase_rank <= 10
