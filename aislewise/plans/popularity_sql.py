"""DuckDB reference queries for ``plans.popularity``."""

from aislewise.plans.shared_sql import YEARMONTH, list_entries, top

_MOST_RATED_FIRST = "rating_count DESC, product_id"
_RATING_COUNTS = "SELECT product_id, count(*) AS rating_count FROM ratings WHERE product_id IS NOT NULL GROUP BY 1"
_MONTHLY_COUNTS = f"""
    SELECT {YEARMONTH} AS yearmonth, product_id, count(*) AS rating_count
    FROM ratings WHERE product_id IS NOT NULL AND yearmonth IS NOT NULL GROUP BY 1, 2"""
_MEAN_SCORES = """
    SELECT product_id, avg(score) AS avg_score, count(*) AS rating_count
    FROM ratings WHERE product_id IS NOT NULL AND isfinite(score) GROUP BY 1"""

POPULARITY_JOB = f"""
SELECT 'hot' AS collection, 'all' AS yearmonth, *, NULL::DOUBLE AS avg_score FROM ({_RATING_COUNTS})
UNION ALL SELECT 'recent_hot', *, NULL FROM ({_MONTHLY_COUNTS})
UNION ALL SELECT 'high_score', 'all', product_id, NULL, avg_score FROM ({_MEAN_SCORES})
"""

POPULARITY_RANKINGS = top(
    POPULARITY_JOB,
    "collection, yearmonth",
    "rating_count DESC, round(avg_score, 9) DESC, product_id",
    limit=None,
)

HOT_PRODUCTS = f"{_RATING_COUNTS} ORDER BY {_MOST_RATED_FIRST}"

RECENT_HOT_PRODUCTS = f"{_MONTHLY_COUNTS} ORDER BY yearmonth DESC, {_MOST_RATED_FIRST}"

HIGH_SCORE_PRODUCTS = f"{_MEAN_SCORES} ORDER BY round(avg_score, 9) DESC, product_id"

TOP_HOT_PRODUCTS = top(_RATING_COUNTS, "true", _MOST_RATED_FIRST)

TOP_PRODUCTS_PER_MONTH = top(_MONTHLY_COUNTS, "yearmonth", _MOST_RATED_FIRST)

TOP_RATED_PRODUCTS = top(
    f"{_MEAN_SCORES} HAVING count(*) >= 10",
    "true",
    "round(avg_score, 9) DESC, product_id",
)

TRAILING_HOT_PRODUCTS = top(
    """
    SELECT window_days, epoch(TIMESTAMP '2025-01-01' - to_days(window_days))::BIGINT AS window_start,
        product_id, count(*) AS rating_count
    FROM ratings, (VALUES (1), (7), (30)) windows(window_days)
    WHERE product_id IS NOT NULL AND rated_at >= window_start AND rated_at < epoch(TIMESTAMP '2025-01-01')
    GROUP BY ALL""",
    "window_days",
    _MOST_RATED_FIRST,
    limit=None,
)

CATEGORY_HOT_PRODUCTS = top(
    f"""
    SELECT DISTINCT regexp_replace(piece, '^ +| +$', '', 'g') AS category, product_id, rating_count
    FROM (SELECT product_id, unnest(string_split(categories, '|')) AS piece FROM products)
    JOIN ({_RATING_COUNTS}) USING (product_id)
    WHERE category <> ''""",
    "category",
    _MOST_RATED_FIRST,
)

COLD_START_RECS = f"""
WITH personal AS (
    SELECT owner_id AS user_id, product_id, min(place) AS place
    FROM {list_entries("user_lists", "user_id")} WHERE product_id IS NOT NULL GROUP BY ALL),
users AS (SELECT user_id FROM ratings WHERE user_id IS NOT NULL UNION SELECT user_id FROM user_lists),
offers AS (
    SELECT user_id, product_id, 'personal' AS source, place AS priority FROM personal
    UNION ALL
    SELECT user_id, product_id, 'hot', -rating_count
    FROM (SELECT * FROM users, ({_RATING_COUNTS}))
    ANTI JOIN ratings USING (user_id, product_id) ANTI JOIN personal USING (user_id, product_id))
SELECT user_id, product_id, pos, source FROM ({top("FROM offers", "user_id", "source = 'hot', priority, product_id")})
"""
