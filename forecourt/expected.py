"""Reference DuckDB SQL that defines the expected result of each query.

Each package stores these statements in its `sql` directory, one file per query, and the tests
compare the Spark results against them. They are written for clarity, not for scale. Shared logic
is defined once here as macros, referenced as `@name` or `@name(argument)`.
"""

import re
from pathlib import Path

_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_SPACE = r"\s\p{Z}\x0B\x1C-\x1F\x85"

SHARED_SQL = {
    "priced": "(isfinite(price) AND price > 0)",
    "comparable": "(@priced AND make_name IS NOT NULL AND model_name IS NOT NULL"
    " AND year IS NOT NULL)",
    "band": "@band_of(price)",
    "band_of": "CASE WHEN $1 < 20000 THEN 'bassa' WHEN $1 <= 50000 THEN 'media' ELSE 'alta' END",
    "number": f"CASE WHEN regexp_full_match($1, ' *{_DECIMAL} *') THEN trim($1) END",
    "number_or_nan": "CASE WHEN trim($1, ' ') = 'NaN' THEN 'NaN' ELSE @number($1) END",
    "float": "(CASE WHEN trim($1, ' ') = 'Infinity' THEN 'inf' ELSE @number_or_nan($1) END)::FLOAT",
    "is_integer": r"coalesce(regexp_full_match($1, ' *[+-]?\d+ *'), false)",
    "integer": "CASE WHEN @is_integer($1) THEN TRY_CAST($1 AS BIGINT) END",
    "truncated": "TRY_CAST(trunc((@number($1))::DOUBLE) AS BIGINT)",
    "listed_on": r"CASE WHEN regexp_full_match(listed_date, '\d{4}-\d\d-\d\d')"
    " THEN TRY_CAST(listed_date AS DATE) END",
    "utc_date": "($1 AT TIME ZONE 'UTC')::DATE",
    "stripped": f"regexp_replace($1, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')",
    "left_stripped": f"regexp_replace($1, '^[{_SPACE}]+', '')",
    "years": "coalesce(array_to_string(list_sort(list_distinct(list(year))), $1), '')",
    "words": r"regexp_extract_all(lower(description), '[\p{L}\p{N}_]+')",
    "ascii_words": r"regexp_extract_all(lower(description), '\w\w+')",
    "glued_words": "regexp_extract_all(regexp_replace(lower(description),"
    rf" '[^\p{{L}}\p{{N}}_{_SPACE}]', '', 'g'), '[^{_SPACE}]+')",
    "glued_ascii_words": "regexp_extract_all("
    r"lower(regexp_replace(description, '[^\w\s\x0B]', '', 'g')), '\w+')",
    "ranked_terms": "list(term ORDER BY occurrences DESC, term)",
    "city_terms": "(SELECT city, year, @band AS band, unnest(@words) AS term FROM listings)",
    "city_term_counts": "(SELECT *, count(*) AS occurrences FROM @city_terms GROUP BY ALL)",
    "city_top_terms": "(SELECT city, year, band, array_to_string(@ranked_terms[:3], ' ')"
    " AS top_terms FROM @city_term_counts GROUP BY city, year, band)",
    "options": "list_filter(list_distinct(regexp_extract_all(major_options, '''([^'']*)''', 1)),"
    " lambda o: o <> '')",
    "km": "2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2"
    " + cos(radians(a.latitude)) * cos(radians(b.latitude))"
    " * sin(radians(b.longitude - a.longitude) / 2) ^ 2)))",
    "events": "(SELECT DISTINCT * FROM listing_feed)",
    "last_events": "(SELECT * FROM listing_feed QUALIFY row_number()"
    " OVER (PARTITION BY listing_id ORDER BY event_time DESC, event_id DESC) = 1)",
    "clean_listings": """(
        SELECT * FROM (
            SELECT * REPLACE (
                @float(price) AS price, @float(horsepower) AS horsepower,
                @float(engine_displacement) AS engine_displacement,
                TRY_CAST(@truncated(year) AS INTEGER) AS year)
            FROM raw_listings)
        WHERE make_name <> '' AND model_name <> '' AND year IS NOT NULL
            AND price > 0 AND horsepower > 0 AND engine_displacement > 0)""",
    "line_fields": """(
        SELECT line_id, file_name, line, len(f) AS field_count, f[8] AS city,
            f[11] AS daysonmarket, f[13] AS description, f[15] AS engine_displacement,
            f[28] AS horsepower, f[43] AS make_name, f[46] AS model_name, f[49] AS price,
            f[66] AS year
        FROM (
            SELECT *, list_transform(
                regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
                lambda x: replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(x, '^"(?:[^"]|"")*"?', '')) AS f
            FROM listing_lines))""",
}


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        return _expand_macros(SHARED_SQL[match[1]].replace("$1", match[2] or ""))

    return re.sub(r"@(\w+)(?:\(([^()]*)\))?", expand_match, sql)


def expected_sql() -> dict[str, str]:
    """Return the available reference SQL by query name. It reads views named after input tables."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {
        file.stem: _expand_macros(file.read_text(encoding="utf-8")) for file in files
    }
