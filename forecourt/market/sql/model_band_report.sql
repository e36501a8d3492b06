WITH used AS (
    SELECT upper(@stripped(make_name)) AS make, upper(@stripped(model_name)) AS model,
        @band AS band, price, daysonmarket, year, description
    FROM listings
    WHERE make <> '' AND model <> '' AND @priced
), summary AS (
    SELECT make, model, band, count(*) AS num_auto, avg(price) AS avg_price,
        avg(daysonmarket) AS avg_days, @years('|') AS years
    FROM used
    GROUP BY make, model, band
), counts AS (
    SELECT make, model, band, term, count(*) AS occurrences
    FROM (SELECT make, model, band, unnest(@words) AS term FROM used)
    GROUP BY ALL
)
SELECT summary.*, coalesce(top, '') AS top3_terms
FROM summary
LEFT JOIN (
    SELECT make, model, band, array_to_string(@ranked_terms[:3], ' ') AS top
    FROM counts GROUP BY make, model, band
) USING (make, model, band)
