"""DuckDB reference queries for ``plans.loading``."""

from aislewise.plans.shared_sql import (
    DECODED_PRODUCT_LINES,
    DECODED_RATING_LINES,
    FILE_PRODUCTS,
    FILE_RATINGS,
    RATINGS_WITH_IDS,
    SCORED_RATINGS,
    YEARMONTH,
)

PARSE_PRODUCTS = f"SELECT * FROM {FILE_PRODUCTS}"

PARSE_RATINGS = f"SELECT * FROM {FILE_RATINGS}"

MALFORMED_LINES = f"""
SELECT 'product_lines' AS source, line_no, line_text, reason FROM {DECODED_PRODUCT_LINES} WHERE reason IS NOT NULL
UNION ALL
SELECT 'rating_lines', line_no, line_text, reason FROM {DECODED_RATING_LINES} WHERE reason IS NOT NULL
"""

RECOVER_DATED_RATINGS = f"""
SELECT line_no, user_id, product_id, score, time_text,
    CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = time_text AND year(parsed) >= 1970
        THEN epoch(parsed)::BIGINT END AS rated_at
FROM (
    SELECT *, fields[4] AS time_text, try_strptime(fields[4], '%Y-%m-%d %H:%M:%S') AS parsed
    FROM {DECODED_RATING_LINES} WHERE reason = 'bad_time')
"""

_LOAD_COUNTS = """
    count(*) AS lines_read, count(*) - count(reason) AS rows_stored, count(reason) AS lines_rejected,
    count(DISTINCT product_id) FILTER (reason IS NULL) AS distinct_products"""

LOAD_JOB = f"""
SELECT 'products' AS collection, {_LOAD_COUNTS} FROM {DECODED_PRODUCT_LINES}
UNION ALL
SELECT 'ratings', {_LOAD_COUNTS} FROM {DECODED_RATING_LINES}
"""

RATING_YEARMONTH = (
    f"SELECT *, coalesce({YEARMONTH}, 'unknown') AS yearmonth FROM ratings"
)

MONTHLY_RATING_STORE = f"""
SELECT coalesce({YEARMONTH}, 'unknown') AS yearmonth, count(*) AS rating_count,
    count(DISTINCT user_id) AS user_count, count(DISTINCT product_id) AS product_count,
    min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY 1
"""

MERGE_LATEST_RATINGS = f"""
SELECT * FROM (
    SELECT user_id, product_id, score, rated_at, 'stored' AS origin FROM {SCORED_RATINGS}
    UNION ALL
    SELECT user_id, product_id, score, rated_at, 'file' FROM {FILE_RATINGS})
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id ORDER BY rated_at DESC NULLS LAST, score DESC, origin = 'file') = 1
"""

MERGE_CATALOGUE = f"""
WITH incoming AS (
    SELECT * EXCLUDE (line_no) FROM {FILE_PRODUCTS}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1)
SELECT *, CASE WHEN product_id IN (SELECT product_id FROM products) THEN 'replaced' ELSE 'added' END AS action
FROM incoming
UNION ALL
SELECT *, 'kept' FROM products ANTI JOIN incoming USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY
    product_name DESC NULLS LAST, image_url DESC NULLS LAST, categories DESC NULLS LAST, tags DESC NULLS LAST) = 1
"""

RATING_QUALITY_REPORT = f"""
SELECT *, (SELECT count(*) FROM ratings) AS total_rows FROM (
    SELECT 'null_user' AS rule, count(*) AS failed_rows FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_product', count(*) FROM ratings WHERE product_id IS NULL
    UNION ALL SELECT 'unusable_score', count(*) FROM ratings WHERE isfinite(score) IS NOT TRUE
    UNION ALL SELECT 'score_off_scale', count(*) FROM ratings WHERE isfinite(score) AND (score < 0.5 OR score > 5)
    UNION ALL SELECT 'unusable_time', count(*) FROM ratings WHERE {YEARMONTH} IS NULL
    UNION ALL SELECT 'unknown_product', count(product_id) FROM ratings ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, product_id)) FROM {RATINGS_WITH_IDS})
"""

DISTINCT_USERS_PRODUCTS = f"""
SELECT 'user' AS kind, user_id AS entity_id, count(*) AS rating_count FROM {SCORED_RATINGS} GROUP BY user_id
UNION ALL
SELECT 'product', product_id, count(*) FROM {SCORED_RATINGS} GROUP BY product_id
"""
