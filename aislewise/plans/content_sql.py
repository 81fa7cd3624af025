"""DuckDB reference queries for ``plans.content``."""

from aislewise.plans.shared_sql import (
    FILE_PRODUCTS,
    SCORED_RATINGS,
    top_per_user,
    top_neighbours,
)


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 1 << bits)} + (({value}) >> {32 - bits}))"


def _murmur3_mix(word: str) -> str:
    return _multiply_uint32(
        _rotate_left(_multiply_uint32(word, 0xCC9E2D51), 15), 0x1B873593
    )


# MurmurHash3 (x86, 32-bit, seed 42) of each term's UTF-8 bytes, as a signed integer modulo 500.
_TERM_BUCKETS = f"""(
    SELECT term, (((unsigned - (unsigned >> 31) * 4294967296) % 500 + 500) % 500)::INT AS bucket
    FROM (SELECT term, xor(h, h >> 16)::BIGINT AS unsigned
    FROM (SELECT term, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h
    FROM (SELECT term, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h
    FROM (SELECT term, xor(xor(words[size // 4 + 1], size::UBIGINT), list_reduce(
        list_prepend(42::UBIGINT, words[:size // 4]),
        lambda h, word: ({_rotate_left("xor(h, word)", 13)} * 5 + {0xE6546B64}::UBIGINT) % 4294967296::UBIGINT)) AS h
    FROM (SELECT term, size, list_transform(words, lambda word: {_murmur3_mix("word")}) AS words
    FROM (SELECT term, size, list_transform(range(0, 2 * size + 1, 8), lambda i: (
        '0x' || digits[i + 7:i + 8] || digits[i + 5:i + 6] || digits[i + 3:i + 4] || digits[i + 1:i + 2]
    )::UBIGINT) AS words
    FROM (SELECT DISTINCT term, strlen(term) AS size, hex(encode(term)) || '00000000' AS digits FROM terms))))))))"""


def _term_counts(documents: str) -> str:
    return rf"""(
    SELECT product_id, term, count(*)::INT AS tf
    FROM (
        SELECT product_id, unnest(string_split(regexp_replace(cut, '\|+$', ''), '|')) AS term
        FROM (SELECT product_id, regexp_replace(document, '[ \x09-\x0D]', '|', 'g') AS cut FROM {documents})
        WHERE NOT regexp_full_match(cut, '\|+'))
    GROUP BY ALL)"""


def _tfidf_weights(term_counts: str, corpus_counts: str, feature_col: str) -> str:
    return f"""(
    SELECT product_id, {feature_col}, tf, ln((m + 1) / (coalesce(df, 0) + 1)) AS idf, tf * idf AS weight
    FROM {term_counts} LEFT JOIN (SELECT {feature_col}, count(*) AS df FROM {corpus_counts} GROUP BY ALL) USING ({feature_col}),
        (SELECT count(*) AS m FROM tag_documents))"""


def _l2_normalize(weights: str, feature_col: str, id_col: str = "product_id") -> str:
    return f"""(
    SELECT {id_col}, {feature_col} AS feature, weight / sqrt(sum(weight * weight) OVER (PARTITION BY {id_col})) AS weight
    FROM {weights} WHERE weight > 0)"""


def _cosines(left: str, right: str) -> str:
    return f"""
    SELECT a.product_id, b.product_id AS similar_id, sum(a.weight * b.weight) AS score
    FROM {left} a JOIN {right} b ON a.feature = b.feature AND a.product_id <> b.product_id GROUP BY ALL"""


_WITH_TERMS = f"""
WITH tag_documents AS MATERIALIZED (
    SELECT product_id, max(lower(tags)) AS document FROM products WHERE tags IS NOT NULL GROUP BY ALL),
terms AS MATERIALIZED {_term_counts("tag_documents")}"""
_WITH_TERM_VECTORS = f"{_WITH_TERMS}, vectors AS MATERIALIZED {_l2_normalize(_tfidf_weights('terms', 'terms', 'term'), 'term')}"
_WITH_BUCKETS = f"""{_WITH_TERMS},
buckets AS MATERIALIZED (
    SELECT product_id, bucket, sum(tf)::INT AS tf FROM terms JOIN {_TERM_BUCKETS} USING (term) GROUP BY ALL)"""

TAG_TERMS = f"{_WITH_TERMS} SELECT * FROM terms"

TAG_VOCABULARY = f"""{_WITH_TERMS}
SELECT term, df, ln(((SELECT count(*) FROM tag_documents) + 1) / (df + 1)) AS idf,
    bucket, count(*) OVER (PARTITION BY bucket) AS bucket_terms
FROM (SELECT term, count(*) AS df FROM terms GROUP BY ALL) JOIN {_TERM_BUCKETS} USING (term)
"""

TFIDF_VECTORS = (
    f"{_WITH_TERMS} SELECT * FROM {_tfidf_weights('terms', 'terms', 'term')}"
)

HASHED_TFIDF_VECTORS = (
    f"{_WITH_BUCKETS} SELECT * FROM {_tfidf_weights('buckets', 'buckets', 'bucket')}"
)

CONTENT_SIMILARITY_JOB = f"""{_WITH_BUCKETS},
vectors AS MATERIALIZED {_l2_normalize(_tfidf_weights("buckets", "buckets", "bucket"), "bucket")}
{top_neighbours(_cosines("vectors", "vectors"), limit=None)}
"""

CONTENT_TOP_SIMILAR = (
    f"{_WITH_TERM_VECTORS} {top_neighbours(_cosines('vectors', 'vectors'))}"
)

NEW_PRODUCT_NEIGHBOURS = f"""{_WITH_TERM_VECTORS},
new_documents AS (
    SELECT product_id, lower(arg_max(tags, line_no)) AS document
    FROM {FILE_PRODUCTS} ANTI JOIN products USING (product_id) GROUP BY ALL),
new_vectors AS {_l2_normalize(_tfidf_weights(_term_counts("new_documents"), "terms", "term"), "term")}
{top_neighbours(_cosines("new_vectors", "vectors"))}
"""

CONTENT_USER_RECS = f"""{_WITH_TERM_VECTORS},
profiles AS (
    SELECT user_id, feature, sum(weight) AS weight
    FROM (SELECT DISTINCT user_id, product_id FROM {SCORED_RATINGS} WHERE score > 3) JOIN vectors USING (product_id)
    GROUP BY ALL),
scores AS (
    SELECT user_id, product_id, sum(a.weight * b.weight) AS score
    FROM {_l2_normalize("profiles", "feature", "user_id")} a JOIN vectors b USING (feature) GROUP BY ALL)
{top_per_user("FROM scores ANTI JOIN ratings USING (user_id, product_id)")}
"""
