"""DuckDB reference queries for ``plans.cooccurrence``."""

from aislewise.plans.shared_sql import (
    FILE_RATINGS,
    RATINGS_WITH_IDS,
    top_per_user,
    top_neighbours,
    top,
)


def pair_similarities(ratings: str) -> str:
    """Build SQL for the counts and score of each ordered pair of distinct products that share a user in ``ratings``."""
    return f"""(
    WITH baskets AS MATERIALIZED (SELECT user_id, product_id, count(*) AS n FROM {ratings} GROUP BY ALL),
    counts AS (SELECT product_id, sum(n)::BIGINT AS n FROM baskets GROUP BY ALL),
    pairs AS (
        SELECT a.product_id, b.product_id AS similar_id, sum(a.n * b.n)::BIGINT AS together
        FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL)
    SELECT pairs.*, a.n AS product_count, b.n AS similar_count, together / sqrt(a.n::DOUBLE * b.n) AS score
    FROM pairs JOIN counts a ON a.product_id = pairs.product_id JOIN counts b ON b.product_id = pairs.similar_id)"""


def rater_similarities(ratings: str) -> str:
    return pair_similarities(f"(SELECT DISTINCT user_id, product_id FROM {ratings})")


def _top_similar_by_raters(ratings: str) -> str:
    pairs = f"SELECT product_id, similar_id, together AS shared_users, score FROM {rater_similarities(ratings)}"
    return top_neighbours(pairs)


def _recommendations(ratings: str) -> str:
    return top_per_user(f"""
    SELECT * FROM (
        SELECT user_id, similar_id AS product_id, sum(verdict * score) AS score, count(*) AS support
        FROM (SELECT user_id, product_id, avg(score) AS verdict FROM {ratings} WHERE isfinite(score) GROUP BY ALL)
        JOIN ({_top_similar_by_raters(ratings)}) USING (product_id)
        GROUP BY 1, 2)
    ANTI JOIN {ratings} USING (user_id, product_id)""")


ITEM_CF_JOB = top_neighbours(
    f"SELECT product_id, similar_id, score FROM {pair_similarities(RATINGS_WITH_IDS)}",
    limit=None,
)

RATINGS_WITH_COUNT = f"SELECT *, count(*) OVER (PARTITION BY product_id) AS product_count FROM {RATINGS_WITH_IDS}"

COOCCURRENCE_PAIRS = f"SELECT * FROM {pair_similarities(RATINGS_WITH_IDS)}"

ITEM_CF_TOP_SIMILAR = _top_similar_by_raters(RATINGS_WITH_IDS)

_LATEST_RATINGS = top(
    f"FROM {RATINGS_WITH_IDS}",
    "user_id",
    "rated_at DESC NULLS LAST, product_id DESC",
    21,
)

ITEM_CF_RECENT_HISTORY = f"SELECT * FROM {pair_similarities(f'({_LATEST_RATINGS})')}"

_COMBINED_RATINGS = f"""(
    SELECT user_id, product_id FROM {RATINGS_WITH_IDS} UNION ALL SELECT user_id, product_id FROM {FILE_RATINGS})"""

ITEM_CF_INCREMENTAL = f"""
SELECT product_id, similar_id, coalesce(earlier.together, 0) AS together_before,
    later.together, later.product_count, later.similar_count, later.score
FROM {pair_similarities(_COMBINED_RATINGS)} later
LEFT JOIN {pair_similarities(RATINGS_WITH_IDS)} earlier USING (product_id, similar_id)
WHERE product_id < similar_id AND later.together > together_before
"""

ITEM_CF_USER_RECS = _recommendations(RATINGS_WITH_IDS)

_UNRATED_PRODUCTS = """
    SELECT * FROM (FROM users, (SELECT product_id, count(*) AS n FROM train GROUP BY ALL))
    ANTI JOIN train USING (user_id, product_id)"""

ITEM_CF_HIT_RATE = f"""
WITH train AS MATERIALIZED (FROM {RATINGS_WITH_IDS} WHERE rated_at < 1727740800),
targets AS (
    SELECT user_id, product_id FROM {RATINGS_WITH_IDS} WHERE rated_at >= 1727740800
    EXCEPT SELECT user_id, product_id FROM train),
users AS (SELECT user_id, count(*) AS target_count FROM targets SEMI JOIN train USING (user_id) GROUP BY ALL),
offers AS (
    SELECT 'item_cf' AS method, user_id, product_id FROM ({_recommendations("(FROM train)")})
    UNION ALL SELECT 'hot', user_id, product_id FROM ({top(_UNRATED_PRODUCTS, "user_id", "n DESC, product_id")})),
found AS (SELECT method, user_id, count(*) AS n FROM offers SEMI JOIN targets USING (user_id, product_id) GROUP BY ALL)
SELECT method, count(user_id) AS user_count, coalesce(sum(n), 0)::BIGINT AS hits,
    count(n) / nullif(user_count, 0) AS hit_rate, hits / nullif(20 * user_count, 0) AS precision_at_20,
    avg(coalesce(n, 0) / target_count) AS recall_at_20
FROM (FROM (VALUES ('item_cf'), ('hot')) methods(method) LEFT JOIN users ON true)
LEFT JOIN found USING (method, user_id)
GROUP BY method
"""
