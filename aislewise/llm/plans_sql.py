"""Brute-force DuckDB reference queries for ``llm.plans``, covering the result columns that SQL can express."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NORMALISED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_LINES_SQL = """
    SELECT *, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents"""


def _word_windows_sql(subquery: str) -> str:
    """Build SQL that explodes ``words`` into n-grams of size ``width``: ``phrase`` and its start position ``place``."""
    return f"""
    SELECT * EXCLUDE (words), unnest(range(1, len(words) - width + 2)) AS place,
        unnest(list_transform(
            range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM ({subquery})"""


LEAK_COUNTS = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_NORMALISED_WORDS_SQL} AS words FROM documents),
items AS MATERIALIZED (SELECT item_id, {_NORMALISED_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.width)) AS word
    FROM ({_word_windows_sql("FROM texts, (SELECT DISTINCT width FROM items WHERE width > 0)")}) d
    JOIN ({_word_windows_sql("FROM items WHERE width > 0")}) USING (phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT *,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS refers_to
    FROM (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
        FROM pages))
"""

BOILERPLATE_FREE_TEXTS = rf"""
WITH lines AS MATERIALIZED (
    SELECT doc_id, source, line, number, length(text) AS text_chars,
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM ({_LINES_SQL})),
widespread AS (
    SELECT bare, min(doc_id) AS first_id FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 10),
judged AS (
    SELECT doc_id, line, number, doc_id IS NOT DISTINCT FROM first_id AS is_first,
        2 * sum(if(is_first, length(line), 0)) OVER (PARTITION BY doc_id) > text_chars AS is_original,
        first_id IS NOT NULL AND NOT (is_first AND is_original) AS goes
    FROM lines LEFT JOIN widespread USING (bare)),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text,
        count(*) AS n_lines, count(*) FILTER (goes) AS n_removed
    FROM judged GROUP BY doc_id)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

TEXT_STATISTICS = f"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, text, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeats
    FROM ({_LINES_SQL}) WHERE regexp_matches(line, {_WORD_PATTERN}) GROUP BY doc_id),
repeated AS (
    FROM ({_word_windows_sql("SELECT doc_id, words, 8 AS width FROM texts")})
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS repeats
    FROM (SELECT doc_id, unnest(range(place, place + width)) AS word FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    coalesce(lines.repeats, 0) AS n_dup_lines, coalesce(covered.repeats, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id)
"""

# Bitwise CRC-32 using the reflected polynomial.
_CRC32_OF_ID = """xor(4294967295, list_reduce(
    list_prepend(4294967295, flatten(list_transform(
        string_split(doc_id::VARCHAR, ''), lambda digit: [ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0]))),
    lambda crc, code: xor(xor(crc, code) >> 1, (xor(crc, code) & 1) * 3988292384)))"""

# A space is used as the end-of-text token, since no word can contain one.
UNIGRAM_SCORES = f"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}), ' ')) AS token
    FROM (SELECT *, {_CRC32_OF_ID} % 7 = 2 AS held_out FROM documents)),
counts AS MATERIALIZED (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

_SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([a-z0-9+/_.=-]+)"""

KNOWN_SECRET_COUNTS = f"""
SELECT doc_id,
    len(list_filter(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_SECRET_ASSIGNMENT_PATTERN}', 2), lambda m: length(m) >= 6)) AS n_assign,
    len(list_filter(regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+'), lambda m: length(m) >= 20)) AS n_access,
    len(list_filter(regexp_extract_all(coalesce(text, ''), '[0-9a-f]+'), lambda m: length(m) >= 24)) AS n_hex
FROM documents
"""
