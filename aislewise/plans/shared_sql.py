"""DuckDB subqueries shared by the reference queries of several plans.

The queries are deliberately brute force: they define the expected results independently of the plans' algorithms.
"""

RATINGS_WITH_IDS = (
    "(SELECT * FROM ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL)"
)
SCORED_RATINGS = f"(SELECT * FROM {RATINGS_WITH_IDS} WHERE isfinite(score))"
YEARMONTH = """
    CASE WHEN rated_at BETWEEN 0 AND 253402300799 THEN strftime(make_timestamp(rated_at * 1000000), '%Y%m') END"""


def top(query: str, partition_by: str, order_by: str, limit: int | None = 20) -> str:
    """Build SQL for the top ``limit`` rows per partition (all rows if ``None``), with the row number in ``pos``."""
    ranked = f"SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS pos FROM ({query})"
    return f"SELECT * FROM ({ranked}) WHERE pos <= {limit}" if limit else ranked


def top_neighbours(pairs_query: str, limit: int | None = 20) -> str:
    return top(pairs_query, "product_id", "round(score, 9) DESC, similar_id", limit)


def top_per_user(scores_query: str) -> str:
    return top(scores_query, "user_id", "round(score, 9) DESC, product_id")


def _parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def _stripped(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _decoded_ratings(table: str, text_col: str) -> str:
    parsed_query = rf"""
    SELECT *,
        {_parse_integer("fields[1]")} AS user_id,
        {_parse_integer("fields[2]")} AS product_id,
        CASE WHEN regexp_full_match({_stripped("fields[3]")}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast({_stripped("fields[3]")} AS DOUBLE) END AS score,
        {_parse_integer("fields[4]")} AS rated_at
    FROM (SELECT *, string_split(regexp_replace({text_col}, ',+$', ''), ',') AS fields FROM {table})"""
    return f"""(
    SELECT *,
        CASE WHEN coalesce(len(fields), 0) < 4 THEN 'field_count'
            WHEN user_id IS NULL OR product_id IS NULL THEN 'bad_id'
            WHEN isfinite(score) IS NOT TRUE THEN 'bad_score'
            WHEN rated_at IS NULL THEN 'bad_time' END AS reason
    FROM ({parsed_query}))"""


DECODED_RATING_LINES = _decoded_ratings("rating_lines", "line_text")
DECODED_MESSAGES = _decoded_ratings("rating_messages", "payload")
_PRODUCT_VALUES = rf"""
    SELECT line_no, line_text,
        {_parse_integer("fields[1]")} AS product_id,
        {_stripped("fields[2]")} AS product_name,
        {_stripped("fields[5]")} AS image_url,
        {_stripped("fields[6]")} AS categories,
        {_stripped("fields[7]")} AS tags,
        len(fields) AS field_count
    FROM (SELECT *, string_split(regexp_replace(line_text, '\^+$', ''), '^') AS fields FROM product_lines)"""
DECODED_PRODUCT_LINES = f"""(
    SELECT * EXCLUDE (field_count),
        CASE WHEN field_count < 7 THEN 'field_count' WHEN product_id IS NULL THEN 'bad_id' END AS reason
    FROM ({_PRODUCT_VALUES}))"""

FILE_PRODUCTS = f"(SELECT * EXCLUDE (line_text, reason) FROM {DECODED_PRODUCT_LINES} WHERE reason IS NULL)"
FILE_RATINGS = f"""(
    SELECT line_no, user_id, product_id, score, rated_at FROM {DECODED_RATING_LINES} WHERE reason IS NULL)"""
EVENTS = f"""(
    SELECT message_id, arrived_at, user_id, product_id, score, rated_at FROM {DECODED_MESSAGES} WHERE reason IS NULL)"""


def list_entries(table: str, owner_col: str) -> str:
    """Build a subquery that unnests ``recs``, unfiltered, into ``owner_id``, ``product_id``, ``score`` and ``place``."""
    return f"""(
    SELECT owner_id, entry.product_id AS product_id, entry.score AS score, place::INT AS place
    FROM (SELECT {owner_col} AS owner_id, unnest(recs) AS entry, generate_subscripts(recs, 1) AS place FROM {table}))"""


STORED_SIMILARITIES = f"""(
    SELECT owner_id AS product_id, e.product_id AS similar_id, arg_max(score, place) AS score
    FROM {list_entries("similarity_lists", "product_id")} e
    WHERE e.product_id <> owner_id AND isfinite(score)
    GROUP BY 1, 2)"""


def _valid_vectors(table: str) -> str:
    return f"""(
    SELECT * REPLACE (list_resize(list_filter(features, lambda x: isfinite(x)), 20, 0) AS features)
    FROM {table} WHERE len(features) = 20 AND len(list_filter(features, lambda x: isfinite(x))) = 20)"""


USER_VECTORS = _valid_vectors("user_factors")
PRODUCT_VECTORS = _valid_vectors("product_factors")
FACTOR_COSINES = f"""(
    WITH sized AS MATERIALIZED (SELECT *, sqrt(list_dot_product(features, features)) AS norm FROM {PRODUCT_VECTORS})
    SELECT a.product_id, b.product_id AS similar_id,
        list_dot_product(a.features, b.features) / (a.norm * b.norm) AS score
    FROM sized a JOIN sized b ON a.product_id <> b.product_id
    WHERE a.norm > 0 AND b.norm > 0)"""
