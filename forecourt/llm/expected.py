"""DuckDB SQL reference implementations of selected corpus queries.

The queries read views named after the tables in the data directory. Tests compare their results
with the output of the Spark jobs. They are written for clarity, not for scale.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"[^\x20\x09-\x0D]+"
_ALNUM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UNNEST_WORDS = "len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '{_ALNUM_WORD}') AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWERED}, '{_ALNUM_WORD}') AS words
    FROM benchmark),
windows AS (
    SELECT item_id, width, array_to_string(words[place : place + width - 1], ' ') AS passage
    FROM (
        SELECT *, least(len(words), 10) AS width,
            unnest(range(1, greatest(len(words) - 8, 2))) AS place
        FROM items WHERE len(words) > 0)),
passages AS (
    SELECT doc_id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM (SELECT doc_id, {_UNNEST_WORDS} FROM docs)
    JOIN (SELECT DISTINCT width FROM windows) ON width <= n_words),
hits AS (
    SELECT doc_id, count(DISTINCT covered) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS covered
        FROM passages JOIN windows USING (width, passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

# Every five hex digits of the digest encode to four base32 characters.
ARCHIVE_ROUND_TRIP_SQL = f"""
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
records AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digits,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda n: substr('{ascii_uppercase}234567',
        1 + ((('0x' || substr(digits, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5)) & 31), 1)),
        '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '{_WORD}') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, {_UNNEST_WORDS} FROM docs)
    QUALIFY place <= greatest(n_words - 4, 1)),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT links.doc_id, reached FROM links JOIN reachable ON reachable.doc_id = other)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reachable.doc_id) AS n_shingles,
    min(reached) AS component_id
FROM reachable GROUP BY doc_id
"""

RULE_VERDICTS_SQL = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
docs AS (
    SELECT *, regexp_extract_all(text, '{_WORD}') AS words,
        list_filter(string_split(text, chr(10)), lambda x: regexp_matches(x, '{_WORD}')) AS lines
    FROM texts),
phrases AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS phrase
    FROM (SELECT doc_id, {_UNNEST_WORDS} FROM docs)
    QUALIFY place <= n_words - 2),
repeated AS (
    SELECT doc_id, unnest(range(place, place + 3)) AS covered
    FROM (SELECT * FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)),
measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(text, '[A-Z]')) AS n_capitals,
        len(list_filter(words, lambda x: regexp_matches(x, '[A-Za-z]|[^\x00-\x7F]'))) AS lettered,
        len(list_filter(lines, lambda x: suffix(x, '...') OR suffix(x, '…'))) AS n_cut_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT covered) FROM repeated WHERE doc_id = docs.doc_id) AS n_repeat_words
    FROM docs),
ruled AS (
    SELECT *, [
        if(n_words < 50, 'too_short', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(4 * n_symbols > n_words, 'many_symbols', NULL),
        if(2 * n_capitals > word_chars, 'mostly_capitals', NULL),
        if(10 * lettered < 7 * n_words, 'few_letters', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'odd_word_length', NULL),
        if(n_cut_lines > 1 AND 10 * n_cut_lines > 3 * n_lines, 'cut_off_lines', NULL)] AS failed
    FROM measured),
named AS (SELECT *, coalesce(array_to_string(failed, ','), '') AS failed_rules FROM ruled)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    coalesce(failed[1], failed[2]) IS NOT NULL AS base_failed,
    failed_rules IN ('', 'repeated_lines', 'odd_word_length', 'cut_off_lines') AS kept,
    2 AS policy_version,
    list_sum(list_transform(failed, lambda x, n: if(x IS NULL, 0, 1 << (n - 1))))::BIGINT
        AS failures,
    failed_rules
FROM named
"""
