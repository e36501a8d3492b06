WITH sides AS (
    SELECT date_trunc('week', @utc_date(event_time))::DATE AS week_start, *
    FROM @events WHERE event_type = 'add'
    UNION ALL BY NAME
    SELECT * FROM listings
), unpivoted AS (
    SELECT week_start,
        unnest(['price', 'mileage', 'horsepower', 'engine_displacement', 'year',
            'city', 'make_name', 'model_name']) AS column_name,
        unnest([price, mileage, horsepower, engine_displacement, year]) AS number,
        unnest([NULL, NULL, NULL, NULL, NULL, city, make_name, model_name]) AS text
    FROM sides
), cells AS (
    SELECT weeks.week_start, column_name, number, text, u.week_start IS NULL AS crawled,
        coalesce(isfinite(number), text IS NOT NULL) AS known
    FROM (SELECT DISTINCT week_start FROM sides WHERE week_start IS NOT NULL) AS weeks
    JOIN unpivoted u ON u.week_start IS NULL OR u.week_start = weeks.week_start
), counts AS (
    SELECT week_start, column_name, number, text,
        count(*) FILTER (crawled) AS a, count(*) FILTER (NOT crawled) AS b
    FROM cells WHERE known GROUP BY ALL
), gaps AS (
    SELECT *, nullif(sum(a) OVER whole, 0) AS all_a, nullif(sum(b) OVER whole, 0) AS all_b,
        sum(a) OVER up_to AS low_a, sum(b) OVER up_to AS low_b
    FROM counts
    WINDOW whole AS (PARTITION BY week_start, column_name),
        up_to AS (PARTITION BY week_start, column_name ORDER BY number)
), distances AS (
    SELECT week_start, column_name, CASE WHEN count(text) = 0
        THEN max(abs(low_a / all_a - low_b / all_b))
        ELSE sum(abs(a / all_a - b / all_b)) / 2 END AS distance
    FROM gaps GROUP BY ALL
), shares AS (
    SELECT week_start, column_name, count(*) FILTER (NOT crawled) AS week_rows,
        avg((NOT known)::INTEGER) FILTER (crawled) AS crawl_missing_share,
        avg((NOT known)::INTEGER) FILTER (NOT crawled) AS week_missing_share
    FROM cells GROUP BY ALL
)
SELECT * FROM shares LEFT JOIN distances USING (week_start, column_name)
