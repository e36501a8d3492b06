WITH used AS (
    SELECT @band AS band, description, count(*) OVER () AS total,
        count(*) OVER (PARTITION BY @band) AS band_size
    FROM listings
    WHERE @priced
), counts AS (
    SELECT band, term, total, band_size, count(*) AS band_rows,
        (sum(count(*)) OVER (PARTITION BY term))::BIGINT AS all_rows
    FROM (SELECT band, total, band_size, unnest(list_distinct(@words)) AS term FROM used)
    GROUP BY band, term, total, band_size
)
SELECT band,
    (row_number() OVER (
        PARTITION BY band ORDER BY band_rows / all_rows DESC, band_rows DESC, term
    ))::INTEGER AS term_rank,
    term, band_rows, all_rows, (band_rows / all_rows) / (band_size / total) AS lift
FROM counts
WHERE all_rows >= 20 AND 200 * all_rows >= total
QUALIFY term_rank <= 25
