WITH RECURSIVE baskets AS (
    SELECT list_sort(@options) AS items, count(*) AS n, sum(count(*)) OVER () AS equipped
    FROM listings
    WHERE len(items) > 0
    GROUP BY items
), held AS (
    SELECT []::VARCHAR[] AS chosen, items AS remaining, n, equipped FROM baskets
    UNION ALL
    SELECT list_append(chosen, remaining[place]), remaining[place + 1:], n, equipped
    FROM (SELECT *, unnest(range(1, len(remaining) + 1)) AS place FROM held)
    QUALIFY 20 * sum(n) OVER (PARTITION BY chosen, remaining[place]) >= equipped
)
SELECT array_to_string(chosen, '|') AS option_set, len(chosen)::INTEGER AS set_size,
    sum(n)::BIGINT AS num_rows, sum(n) / equipped AS support
FROM held
WHERE len(chosen) > 0
GROUP BY chosen, equipped
