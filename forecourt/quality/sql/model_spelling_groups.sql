WITH RECURSIVE models AS (
    SELECT upper(@stripped(make_name)) AS make, upper(@stripped(model_name)) AS model,
        count(*) AS num_rows
    FROM listings
    WHERE make <> '' AND model <> ''
    GROUP BY make, model
), slips AS (
    SELECT a.make, a.model AS one, b.model AS other
    FROM models a JOIN models b
        ON a.make = b.make
        AND regexp_replace(a.model, '\D', '', 'g') = regexp_replace(b.model, '\D', '', 'g'),
        unnest(range(1, length(a.model) + 1)) AS places(n)
    WHERE length(a.model) >= 5 AND length(b.model) >= 5
        AND left(a.model, n - 1) = left(b.model, n - 1)
        AND substr(a.model, n + 1) IN (substr(b.model, n), substr(b.model, n + 1))
), links AS (
    SELECT make, one, other FROM slips UNION SELECT make, other, one FROM slips
), reach(make, model, member) AS (
    SELECT make, model, model FROM models
    UNION
    SELECT r.make, r.model, l.other
    FROM reach r JOIN links l ON l.make = r.make AND l.one = r.member
)
SELECT m.make, m.model, m.num_rows,
    first(g.model ORDER BY g.num_rows DESC, g.model) AS group_model,
    count(*) AS group_spellings, sum(g.num_rows)::BIGINT AS group_rows
FROM models m
JOIN reach r ON r.make = m.make AND r.model = m.model
JOIN models g ON g.make = r.make AND g.model = r.member
GROUP BY m.make, m.model, m.num_rows
