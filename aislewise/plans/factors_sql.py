"""DuckDB reference queries for ``plans.factors``."""

from aislewise.plans.shared_sql import (
    FACTOR_COSINES,
    FILE_RATINGS,
    PRODUCT_VECTORS,
    SCORED_RATINGS,
    USER_VECTORS,
    top_per_user,
    top_neighbours,
)


def with_prediction(ratings: str) -> str:
    """Build SQL that adds the stored model's ``prediction`` to ``ratings``, or null for an unknown user or product."""
    return f"""(
    WITH u AS MATERIALIZED {USER_VECTORS}, p AS MATERIALIZED {PRODUCT_VECTORS}
    SELECT r.*, list_dot_product(u.features, p.features) AS prediction
    FROM {ratings} r LEFT JOIN u USING (user_id) LEFT JOIN p USING (product_id))"""


_POSITIVE_PREDICTIONS = f"""(
    WITH u AS MATERIALIZED {USER_VECTORS}, p AS MATERIALIZED {PRODUCT_VECTORS}
    SELECT user_id, product_id, list_dot_product(u.features, p.features) AS score FROM u, p WHERE score > 0)"""

FACTOR_PREDICTIONS = f"SELECT * EXCLUDE (rated_at) FROM {with_prediction(FILE_RATINGS)} WHERE prediction IS NOT NULL"

FACTOR_RMSE = f"""
SELECT count(error) AS scored_rows, count(*) - count(error) AS skipped_rows, sqrt(avg(error)) AS rmse,
    sqrt(sum(error * repeats) / sum(repeats) FILTER (error IS NOT NULL)) AS paired_rmse
FROM (
    SELECT (prediction - score) ** 2 AS error, count(*) OVER (PARTITION BY user_id, product_id) AS repeats
    FROM {with_prediction(SCORED_RATINGS)})
"""

FACTOR_USER_RECS = top_per_user(f"FROM {_POSITIVE_PREDICTIONS}")

FACTOR_UNRATED_RECS = top_per_user(
    f"FROM {_POSITIVE_PREDICTIONS} SEMI JOIN products USING (product_id) ANTI JOIN ratings USING (user_id, product_id)"
)

FACTOR_SIMILARITIES = f"SELECT * FROM {FACTOR_COSINES} WHERE round(score, 9) > 0.3"

FACTOR_TOP_SIMILAR = top_neighbours(f"FROM {FACTOR_COSINES} WHERE score > 0")
