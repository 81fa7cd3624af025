"""DuckDB reference queries for ``plans.online``. Each event is joined to the user's full prior rating history."""

from aislewise.plans.cooccurrence_sql import pair_similarities
from aislewise.plans.shared_sql import (
    EVENTS,
    RATINGS_WITH_IDS,
    SCORED_RATINGS,
    STORED_SIMILARITIES,
    top,
)

NEWEST_FIRST = "rated_at DESC NULLS LAST, product_id DESC, score DESC"

LOGGED_EVENTS = f"""
events AS MATERIALIZED {EVENTS},
histories AS MATERIALIZED (
    SELECT message_id, h.product_id, h.score, h.rated_at FROM events JOIN {SCORED_RATINGS} h USING (user_id)
    UNION ALL
    SELECT e.message_id, h.product_id, h.score, h.rated_at
    FROM events e JOIN events h ON h.user_id = e.user_id AND h.message_id < e.message_id)"""

LATEST_RATINGS_AS_EVENTS = f"""
numbered AS MATERIALIZED (
    SELECT *, user_id AS message_id FROM ({top(f"FROM {SCORED_RATINGS}", "user_id", NEWEST_FIRST, None)})),
events AS (FROM numbered WHERE pos = 1),
histories AS (SELECT message_id, product_id, score, rated_at FROM numbered WHERE pos > 1)"""

_UNRATED_NEIGHBOURS = """
    SELECT message_id, user_id, s.similar_id AS product_id, s.score AS sim, s.compared
    FROM events e JOIN similarities s USING (product_id)
    WHERE NOT EXISTS (FROM histories h WHERE h.message_id = e.message_id AND h.product_id = s.similar_id)"""


def _with_candidates(event_ctes: str, similarities: str, compared: str) -> str:
    return f"""
WITH {event_ctes},
similarities AS MATERIALIZED (SELECT product_id, similar_id, score, {compared} AS compared FROM {similarities}),
candidates AS MATERIALIZED ({top(_UNRATED_NEIGHBOURS, "message_id", "compared DESC, product_id")})"""


def scored_lists(
    event_ctes: str = LOGGED_EVENTS,
    similarities: str = STORED_SIMILARITIES,
    compared: str = "score",
    recent: int | None = None,
) -> str:
    """Build SQL for per-event recommendations. Similarities are ranked and thresholded on the ``compared`` expression."""
    scores_query = f"""
    WITH judged AS MATERIALIZED (
        SELECT message_id, c.user_id, c.product_id, h.product_id AS rated_id, h.score
        FROM candidates c JOIN ({top("FROM histories", "message_id", NEWEST_FIRST, recent)}) h USING (message_id))
    SELECT h.message_id, h.user_id, h.product_id,
        count(*) FILTER (h.score > 3) AS high_count, count(*) FILTER (h.score <= 3) AS low_count,
        avg(s.score * h.score) + log10(greatest(1, high_count)) - log10(greatest(1, low_count)) AS score
    FROM judged h JOIN similarities s ON s.product_id = h.product_id AND s.similar_id = h.rated_id
    WHERE s.compared > 0.3
    GROUP BY 1, 2, 3"""
    ranked_query = top(scores_query, "message_id", "round(score, 9) DESC, product_id")
    return f"{_with_candidates(event_ctes, similarities, compared)} {ranked_query}"


USER_HISTORY = f"""
SELECT user_id,
    list({{'product_id': product_id, 'score': score, 'rated_at': rated_at}}
        ORDER BY rated_at NULLS FIRST, product_id, score) AS history,
    count(*) AS rating_count, count(DISTINCT product_id) AS product_count
FROM {SCORED_RATINGS} GROUP BY user_id
"""

USER_HISTORY_PAGES = f"""
SELECT user_id, ((pos - 1) // 100)::INT AS page,
    list({{'product_id': product_id, 'score': score, 'rated_at': rated_at}} ORDER BY pos) AS history
FROM ({top(f"FROM {SCORED_RATINGS}", "user_id", "rated_at NULLS FIRST, product_id, score", None)}) GROUP BY 1, 2
"""

RECENT_RATINGS = f"""
SELECT user_id, pos, product_id, score, rated_at FROM ({top(f"FROM {SCORED_RATINGS}", "user_id", NEWEST_FIRST, 21)})
"""

CANDIDATE_PRODUCTS = f"""{_with_candidates(LOGGED_EVENTS, STORED_SIMILARITIES, "score")}
SELECT * EXCLUDE (compared) FROM candidates
"""

ONLINE_REPLAY = scored_lists()

ONLINE_HIT_RATE = f"""
WITH produced AS (SELECT user_id, message_id, list(product_id) AS products FROM ({ONLINE_REPLAY}) GROUP BY ALL),
held AS (
    SELECT e.*, coalesce(p.products, list_transform(l.recs, lambda entry: entry.product_id)) AS products
    FROM {EVENTS} e
    ASOF LEFT JOIN produced p ON p.user_id = e.user_id AND p.message_id < e.message_id
    LEFT JOIN user_lists l ON l.user_id = e.user_id)
SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date, count(*) AS message_count,
    count(*) FILTER (len(products) > 0) AS with_list,
    count(*) FILTER (list_contains(products, product_id)) AS hits,
    count(*) FILTER (list_contains(products, product_id) AND score > 3) AS high_hits,
    hits / nullif(with_list, 0) AS hit_rate
FROM held GROUP BY 1
"""

LATEST_RATING_RECS = f"""
SELECT user_id, latest.product_id AS trigger_product_id, e.product_id, e.score, e.pos
FROM ({scored_lists(LATEST_RATINGS_AS_EVENTS)}) e
JOIN ({top(f"FROM {SCORED_RATINGS}", "user_id", NEWEST_FIRST, 1)}) latest USING (user_id)
"""

LATEST_RATING_ITEM_CF_RECS = f"""
SELECT user_id, product_id, score, pos
FROM ({scored_lists(LATEST_RATINGS_AS_EVENTS, pair_similarities(RATINGS_WITH_IDS), "round(score, 9)")})
"""
