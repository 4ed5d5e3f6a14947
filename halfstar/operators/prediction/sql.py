"""DuckDB reference SQL for testing the model and prediction queries."""

from halfstar.functions.sql import (
    BASELINE,
    BASELINE_COLD_ZERO,
    MODEL,
    VALID_RATING_FILTER,
    TRAIN,
    RATING_UPDATES,
    MODEL_JOINS,
    deviation_sql,
)

_REQUESTS = f"WITH {TRAIN}, {MODEL} FROM score_requests {MODEL_JOINS} SELECT request_id, user_id, item_id"

NORMALIZED_DEVIATIONS = f"""
WITH {TRAIN}, {MODEL}
SELECT user_id, item_id, rating, m AS user_mean, {deviation_sql("rating", "m")} AS deviation
FROM train JOIN users USING (user_id)"""

ITEM_DEVIATIONS = f"WITH {TRAIN}, {MODEL} SELECT item_id, n AS n_ratings, round(d, 9) AS deviation FROM items"

PUBLISH_BASELINE_MODEL = f"""
WITH {TRAIN}, {MODEL}
SELECT 'item' AS component, item_id AS entity_id, n AS n_ratings, item_mean AS mean_rating, round(d, 9) AS deviation
FROM items
UNION ALL SELECT 'user', user_id, c, m, NULL FROM users
UNION ALL SELECT 'global', 0, count(*), avg(rating), NULL FROM train"""

REFRESH_BASELINE_MODEL = f"""
WITH old_items AS (WITH {TRAIN}, {MODEL} FROM items),
new_items AS (
    WITH {RATING_UPDATES},
    train AS (
        SELECT user_id, item_id, rating FROM ratings WHERE {VALID_RATING_FILTER}
        UNION ALL SELECT user_id, item_id, rating FROM votes),
    {MODEL} FROM items)
SELECT item_id, coalesce(old_items.n, 0) AS n_before, new_items.n AS n_after,
       round(old_items.d, 9) AS deviation_before, round(new_items.d, 9) AS deviation_after
FROM new_items LEFT JOIN old_items USING (item_id)"""

PREDICT_CONSTANT_AND_GLOBAL = (
    f"{_REQUESTS}, 3::DOUBLE AS constant_prediction, g AS global_prediction"
)

PREDICT_USER_MEAN = (
    f"{_REQUESTS}, m IS NOT NULL AS user_seen, coalesce(m, g) AS prediction"
)

PREDICT_ITEM_MEAN = (
    f"{_REQUESTS}, n IS NOT NULL AS item_seen, coalesce(item_mean, g) AS prediction"
)

PREDICT_BASELINE = f"""
{_REQUESTS}, m IS NOT NULL AS user_seen, d IS NOT NULL AS item_seen, {BASELINE} AS prediction,
{BASELINE_COLD_ZERO} AS prediction_cold_zero"""

_PRIOR_RATINGS_WINDOW = "ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"

POINT_IN_TIME_PREDICTIONS = f"""
WITH {TRAIN}
SELECT user_id, item_id, rating, rated_at, avg(rating) OVER ({_PRIOR_RATINGS_WINDOW}) AS global_prediction,
       coalesce(avg(rating) OVER (PARTITION BY user_id {_PRIOR_RATINGS_WINDOW}), global_prediction) AS user_prediction,
       coalesce(avg(rating) OVER (PARTITION BY item_id {_PRIOR_RATINGS_WINDOW}), global_prediction) AS item_prediction
FROM train WHERE rated_at IS NOT NULL"""
