"""DuckDB reference query for the only ``plans.training`` result that does not require fitting a model."""

from aislewise.plans.shared_sql import SCORED_RATINGS

BASELINE_RMSE = f"""
WITH train AS (FROM {SCORED_RATINGS} WHERE rated_at < 1727740800),
test AS (
    SELECT *, (SELECT avg(score) FROM train) AS global_mean
    FROM {SCORED_RATINGS}
    JOIN (SELECT product_id, avg(score) AS product_mean FROM train GROUP BY ALL) USING (product_id)
    JOIN (SELECT user_id, avg(score) AS user_mean FROM train GROUP BY ALL) USING (user_id)
    WHERE rated_at >= 1727740800)
SELECT 'global_mean' AS predictor, count(*) AS scored_rows, sqrt(avg((global_mean - score) ** 2)) AS rmse FROM test
UNION ALL SELECT 'product_mean', count(*), sqrt(avg((product_mean - score) ** 2)) FROM test
UNION ALL SELECT 'user_mean', count(*), sqrt(avg((user_mean - score) ** 2)) FROM test
"""
