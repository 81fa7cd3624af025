"""DuckDB reference queries for ``plans.lists``."""

from aislewise.plans import content_sql, cooccurrence_sql, factors_sql
from aislewise.plans.shared_sql import (
    STORED_SIMILARITIES,
    top_neighbours,
    list_entries,
    top,
)

SIMILARITY_EDGES = f"SELECT * FROM {STORED_SIMILARITIES}"

PRUNE_SIMILARITY_LISTS = f"""
SELECT product_id, list({{'product_id': similar_id, 'score': score}} ORDER BY score DESC, similar_id) AS recs,
    count(*)::INT AS list_size
FROM {STORED_SIMILARITIES} WHERE score > 0.3 GROUP BY product_id
"""

_SIMILAR_IN_CATALOGUE = f"FROM {STORED_SIMILARITIES} WHERE score > 0 AND similar_id IN (SELECT product_id FROM products)"

SIMILAR_PRODUCT_CARDS = f"""
SELECT * FROM ({top(_SIMILAR_IN_CATALOGUE, "product_id", "score DESC, similar_id")})
JOIN (
    SELECT product_id AS similar_id, product_name, image_url FROM products
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY product_name DESC NULLS LAST, image_url DESC NULLS LAST) = 1
) USING (similar_id)
"""

# Deduplicate with a running count: DuckDB's "row_number() = 1" optimisation turns -0.0 into 0.0 inside a list.
UPSERT_USER_LISTS = """
SELECT * FROM (
    SELECT user_id, recs, NULL::BIGINT AS update_id FROM user_lists
    UNION ALL
    SELECT user_id, recs, update_id FROM user_list_updates WHERE len(recs) > 0)
QUALIFY count(*) OVER (PARTITION BY user_id ORDER BY update_id DESC NULLS LAST ROWS UNBOUNDED PRECEDING) = 1
"""

USER_LIST_CLEANUP = top(
    f"""
    SELECT owner_id AS user_id, product_id, arg_min(score, place) AS score, min(place) AS old_pos
    FROM {list_entries("user_lists", "user_id")} e
    WHERE isfinite(score) AND product_id IN (SELECT product_id FROM products)
        AND NOT EXISTS (FROM ratings r WHERE r.user_id = e.owner_id AND r.product_id = e.product_id)
    GROUP BY 1, 2""",
    "user_id",
    "old_pos",
    limit=None,
)

RECOMMENDATION_REASONS = f"""
WITH listed AS (
    SELECT DISTINCT owner_id AS user_id, product_id
    FROM {list_entries("user_lists", "user_id")} WHERE product_id IS NOT NULL),
support AS (
    SELECT l.user_id, l.product_id, s.similar_id, s.score * r.score AS weight
    FROM listed l JOIN {STORED_SIMILARITIES} s USING (product_id)
    JOIN ratings r ON r.user_id = l.user_id AND r.product_id = s.similar_id
    WHERE s.score > 0.3 AND isfinite(r.score) AND r.score > 3)
SELECT user_id, product_id, first(similar_id ORDER BY support.weight DESC, similar_id) AS reason_id,
    max(weight) AS weight, count(DISTINCT similar_id) AS reason_count
FROM listed LEFT JOIN support USING (user_id, product_id) GROUP BY user_id, product_id
"""

RECOMMENDATION_EXPOSURE = f"""
SELECT product_id,
    (SELECT count(DISTINCT owner_id) FROM {list_entries("user_lists", "user_id")} e
        WHERE e.product_id = p.product_id) AS user_list_count,
    (SELECT count(DISTINCT owner_id) FROM {list_entries("similarity_lists", "product_id")} e
        WHERE e.product_id = p.product_id AND owner_id <> e.product_id) AS similarity_list_count,
    (SELECT count(*) FROM ratings r WHERE r.product_id = p.product_id) AS rating_count
FROM (SELECT DISTINCT product_id FROM products) p
"""

HYBRID_SIMILAR_PRODUCTS = top_neighbours(
    f"""
    SELECT product_id, similar_id, coalesce(cf.score, 0) AS cf_score, coalesce(tags.score, 0) AS content_score,
        coalesce(model.score, 0) AS factor_score, (cf_score + content_score + factor_score) / 3 AS score
    FROM ({cooccurrence_sql.ITEM_CF_TOP_SIMILAR}) cf
    FULL JOIN ({content_sql.CONTENT_TOP_SIMILAR}) tags USING (product_id, similar_id)
    FULL JOIN ({factors_sql.FACTOR_TOP_SIMILAR}) model USING (product_id, similar_id)"""
)

SIMILARITY_DRIFT = f"""
SELECT product_id, count(stored.pos)::INT AS old_size, count(model.pos)::INT AS new_size,
    count(stored.pos + model.pos)::INT AS shared_count, shared_count / count(*) AS overlap
FROM ({top(f"FROM {STORED_SIMILARITIES} WHERE score > 0", "product_id", "score DESC, similar_id")}) stored
FULL JOIN ({factors_sql.FACTOR_TOP_SIMILAR}) model USING (product_id, similar_id)
GROUP BY product_id
"""

SIMILARITY_FAMILIES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_id, similar_id]) AS product_id, unnest([similar_id, product_id]) AS neighbour
    FROM {STORED_SIMILARITIES} WHERE score > 0.75),
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM (SELECT product_id FROM similarity_lists UNION SELECT product_id FROM links)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE origin < neighbour)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY ALL)
"""
