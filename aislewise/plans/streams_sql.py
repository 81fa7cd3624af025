"""DuckDB reference queries for ``plans.streams``, computed as a single batch over the full message log."""

from aislewise.plans.cooccurrence_sql import pair_similarities
from aislewise.plans.factors_sql import with_prediction
from aislewise.plans.online_sql import (
    LATEST_RATINGS_AS_EVENTS,
    LOGGED_EVENTS,
    NEWEST_FIRST,
    scored_lists,
)
from aislewise.plans.shared_sql import (
    DECODED_MESSAGES,
    EVENTS,
    FACTOR_COSINES,
    FILE_PRODUCTS,
    FILE_RATINGS,
    YEARMONTH,
    list_entries,
    top,
)


def _latest_lists(entries_query: str) -> str:
    return f"(SELECT * FROM ({entries_query}) QUALIFY message_id = max(message_id) OVER (PARTITION BY user_id))"


_STORED_AND_STREAMED = f"""(
    SELECT user_id, product_id, score, rated_at FROM ratings
    UNION ALL SELECT user_id, product_id, score, rated_at FROM {EVENTS})"""

_WITH_FINAL_ENTRIES = f"""
WITH streamed AS MATERIALIZED {_latest_lists(scored_lists())},
final_entries AS (
    SELECT user_id, pos, product_id, score, message_id FROM streamed
    UNION ALL
    SELECT owner_id, place, product_id, score, NULL FROM {list_entries("user_lists", "user_id")}
    WHERE owner_id NOT IN (SELECT user_id FROM streamed))"""

ONLINE_RECOMMEND_JOB = (
    f"{_WITH_FINAL_ENTRIES} SELECT * EXCLUDE (message_id) FROM final_entries"
)

ONLINE_RESTART_JOB = f"""{_WITH_FINAL_ENTRIES}
SELECT user_id, stored_ratings, max(message_id) AS list_message_id, count(pos)::INT AS list_size,
    max(product_id) FILTER (pos = 1) AS top_product_id
FROM (
    SELECT user_id, count(*) AS stored_ratings
    FROM {_STORED_AND_STREAMED} SEMI JOIN {EVENTS} USING (user_id) GROUP BY ALL)
LEFT JOIN final_entries USING (user_id)
GROUP BY ALL
"""

STREAM_SHORT_HISTORY_RECS = f"""
SELECT user_id, product_id, score, pos, message_id FROM {_latest_lists(scored_lists(recent=21))}
"""

_IS_AFTER_SWAP = f"""coalesce(message_id >= (
    SELECT min(message_id) FROM {EVENTS} WHERE epoch(arrived_at) >= epoch(TIMESTAMP '2025-01-04')), false)"""
_COSINE_KWARGS = {
    "similarities": f"(FROM {FACTOR_COSINES} WHERE score > 0)",
    "compared": "round(score, 9)",
}
_LISTS_OF_BOTH_MODELS = f"""
    SELECT *, 'old' AS model FROM ({scored_lists()}) WHERE NOT {_IS_AFTER_SWAP}
    UNION ALL
    SELECT *, 'new'
    FROM ({scored_lists(**_COSINE_KWARGS)})
    WHERE {_IS_AFTER_SWAP}"""

STREAM_SIMILARITY_SWAP = f"""
SELECT user_id, product_id, score, pos, message_id, model FROM {_latest_lists(_LISTS_OF_BOTH_MODELS)}
"""

GO_LIVE_JOB = f"""
WITH ratings AS MATERIALIZED {FILE_RATINGS},
streamed AS MATERIALIZED {_latest_lists(scored_lists(**_COSINE_KWARGS))},
served AS (
    SELECT user_id, product_id, score, pos AS old_pos, message_id FROM streamed
    UNION ALL
    SELECT user_id, product_id, score, pos, NULL FROM ({scored_lists(LATEST_RATINGS_AS_EVENTS, **_COSINE_KWARGS)})
    WHERE user_id NOT IN (SELECT user_id FROM streamed))
SELECT user_id, product_id, score, (row_number() OVER (PARTITION BY user_id ORDER BY old_pos))::INT AS pos, message_id
FROM served SEMI JOIN {FILE_PRODUCTS} USING (product_id) ANTI JOIN {_STORED_AND_STREAMED} USING (user_id, product_id)
"""

STREAM_HISTORY_LOOKUP = f"""
WITH {LOGGED_EVENTS}
SELECT message_id, e.user_id, e.product_id, count(h.score) AS rating_count,
    count(DISTINCT h.product_id) AS product_count, count(*) FILTER (h.product_id = e.product_id) AS times_rated,
    avg(h.score) AS avg_score
FROM events e LEFT JOIN histories h USING (message_id) GROUP BY 1, 2, 3
"""

STREAM_APPEND_RATINGS = f"SELECT * EXCLUDE (arrived_at) FROM {EVENTS}"

STREAM_DEDUP_RATINGS = f"""
SELECT min(message_id) AS message_id, user_id, product_id, score, rated_at FROM {EVENTS} GROUP BY ALL
"""

_SCORED = f"FROM {_STORED_AND_STREAMED} WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(score)"

STREAM_RECENT_RATINGS = f"""
SELECT user_id, pos, product_id, score, rated_at FROM ({top(_SCORED, "user_id", NEWEST_FIRST, 21)})
"""

STREAM_POPULARITY = f"""
SELECT yearmonth, product_id, count(*) AS rating_count, avg(score) FILTER (isfinite(score)) AS avg_score
FROM (SELECT *, unnest(['all', {YEARMONTH}]) AS yearmonth FROM {_STORED_AND_STREAMED})
WHERE product_id IS NOT NULL AND yearmonth IS NOT NULL
GROUP BY ALL
"""

STREAM_TRENDING_PRODUCTS = top(
    f"""
    SELECT (floor(epoch(arrived_at) / 900)::BIGINT - quarters) * 900 AS window_start,
        product_id, count(*) AS rating_count
    FROM {EVENTS}, range(4) earlier(quarters) GROUP BY ALL""",
    "window_start",
    "rating_count DESC, product_id",
)

STREAM_COOCCURRENCE = (
    f"SELECT * FROM {pair_similarities(EVENTS)} WHERE product_id < similar_id"
)

STREAM_PREDICTION_ERROR = f"""
SELECT floor(epoch(arrived_at) / 3600)::BIGINT * 3600 AS hour_start, count(reason) AS malformed_count,
    count(*) FILTER (reason IS NULL AND prediction IS NULL) AS unknown_count,
    count(prediction) FILTER (reason IS NULL) AS scored_count,
    sqrt(avg((prediction - score) ** 2) FILTER (reason IS NULL)) AS rmse
FROM {with_prediction(DECODED_MESSAGES)} GROUP BY 1
"""
