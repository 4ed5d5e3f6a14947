"""Reference DuckDB SQL for the exact evaluation queries, used by the tests."""

from halfstar.functions.sql import (
    BASELINE_COLD_ZERO,
    UNNEST_METHODS,
    MODEL,
    PREDICTIONS,
    TEST,
    TRAIN,
    MODEL_JOINS,
    deviation_sql,
    rating_sql,
)

_SCORED = f"{TRAIN}, {TEST}, {MODEL}, scored AS (SELECT *, {UNNEST_METHODS} FROM test {MODEL_JOINS})"

# Fits one model per `split` of the `fitting` table, and uses it to score the matching split of the `testing` table.
_SCORED_SPLITS = f"""
overall AS (SELECT split, count(*) AS n_train, avg(rating) AS g FROM fitting GROUP BY ALL),
users AS (SELECT split, user_id, avg(rating) AS m FROM fitting GROUP BY ALL),
items AS (
    SELECT split, item_id, avg(rating) AS item_mean, avg({deviation_sql("rating", "m")}) AS d
    FROM fitting JOIN users USING (split, user_id) GROUP BY ALL),
scored AS (
    SELECT *, {UNNEST_METHODS} FROM testing
    LEFT JOIN overall USING (split) LEFT JOIN users USING (split, user_id) LEFT JOIN items USING (split, item_id))"""

PREDICTION_ERRORS = f"""
WITH {TEST}, {PREDICTIONS}
SELECT model_name, user_id, item_id, rating, prediction, abs(rating - prediction) AS abs_error
FROM predictions JOIN test USING (user_id, item_id)"""

CHECK_PREDICTION_ALIGNMENT = f"""
WITH {TEST}, {PREDICTIONS}, matches AS (FROM predictions JOIN test USING (user_id, item_id)),
counts AS (
    SELECT model_name, (SELECT count(*) FROM test) AS n_truth,
           (SELECT count(*) FROM predictions WHERE model_name = models.model_name) AS n_predicted,
           (SELECT count(*) FROM matches WHERE model_name = models.model_name) AS n_joined,
           (SELECT count(DISTINCT (user_id, item_id)) FROM matches WHERE model_name = models.model_name) AS n_pairs
    FROM (SELECT DISTINCT model_name FROM outside_scores) AS models)
SELECT * EXCLUDE (n_pairs), n_truth - n_pairs AS n_missing, n_truth = n_predicted AND n_truth = n_joined AS ok
FROM counts"""

MODEL_MAE = f"""
SELECT model_name, ok AS aligned, if(ok, avg(abs_error), NULL) AS mae
FROM ({CHECK_PREDICTION_ALIGNMENT}) LEFT JOIN ({PREDICTION_ERRORS}) USING (model_name) GROUP BY model_name, ok"""

COMPARE_PREDICTORS = f"""
WITH {_SCORED},
errors AS (
    SELECT method, rating, rating - prediction AS miss FROM scored
    UNION ALL SELECT 'constant', rating, rating - 3 FROM test
    UNION ALL SELECT 'baseline_cold_zero', rating, rating - {BASELINE_COLD_ZERO} FROM test {MODEL_JOINS})
SELECT method, count(rating) AS n_test, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT unnest(['constant', 'global', 'user_mean', 'item_mean', 'baseline', 'baseline_cold_zero']) AS method)
LEFT JOIN errors USING (method) GROUP BY ALL"""

MAE_BY_SUPPORT = f"""
WITH {_SCORED}
SELECT method, CASE WHEN c >= 20 THEN 'many' WHEN c > 0 THEN 'few' ELSE 'none' END AS user_band,
       CASE WHEN n >= 20 THEN 'many' WHEN n > 0 THEN 'few' ELSE 'none' END AS item_band,
       count(*) AS n_test, avg(abs(rating - prediction)) AS mae
FROM scored GROUP BY ALL"""

CROSS_VALIDATE_PREDICTORS = f"""
WITH {TRAIN},
testing AS (SELECT *, (((user_id::HUGEINT + item_id) % 5 + 5) % 5)::INT AS split FROM train),
fitting AS (
    SELECT folds.split, user_id, item_id, rating
    FROM (SELECT DISTINCT split FROM testing) AS folds JOIN testing ON testing.split <> folds.split),
{_SCORED_SPLITS}
SELECT split AS fold, method, count(*) AS n_test, avg(abs(rating - prediction)) AS mae FROM scored GROUP BY ALL"""

MONTHLY_BACKTEST = f"""
WITH {TRAIN},
testing AS (SELECT *, date_trunc('month', rated_at)::DATE AS split FROM train WHERE rated_at IS NOT NULL),
fitting AS (
    SELECT months.split, user_id, item_id, rating
    FROM (SELECT DISTINCT split FROM testing) AS months JOIN testing ON testing.split < months.split),
{_SCORED_SPLITS}
SELECT split AS month_start, method, n_train, count(*) AS n_test, avg(abs(rating - prediction)) AS mae
FROM scored WHERE n_train > 0 GROUP BY ALL"""

BASELINE_CALIBRATION = f"""
WITH {_SCORED}
SELECT floor(round(2 * prediction, 9))::INT AS bin, count(*) AS n_test, avg(prediction) AS mean_prediction,
       avg(rating) AS mean_rating, avg(abs(rating - prediction)) AS mae
FROM scored WHERE method = 'baseline' GROUP BY ALL"""

BASELINE_SHRINKAGE_SWEEP = f"""
WITH {TRAIN}, {TEST}, {MODEL},
shrinkages AS (SELECT unnest([0, 1, 2, 5, 10, 25])::DOUBLE AS shrinkage),
shrunk AS (
    SELECT shrinkage, rating, coalesce((c * m + shrinkage * g) / (c + shrinkage), g) AS shrunk_m,
           coalesce(n * d / (n + shrinkage), 0) AS shrunk_d
    FROM test {MODEL_JOINS} JOIN shrinkages ON true),
errors AS (SELECT *, rating - {rating_sql("shrunk_d", "shrunk_m")} AS miss FROM shrunk)
SELECT shrinkage, count(rating) AS n_test, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM shrinkages LEFT JOIN errors USING (shrinkage) GROUP BY ALL"""

PAIRED_PREDICTOR_COMPARISON = f"""
WITH {_SCORED},
per_user AS (SELECT user_id, method, avg(abs(rating - prediction)) AS mae FROM scored GROUP BY ALL),
differences AS (
    SELECT user_id, other.method AS rival, round(base.mae - other.mae, 9) AS difference
    FROM per_user AS base JOIN per_user AS other USING (user_id)
    WHERE base.method = 'baseline' AND other.method <> 'baseline')
SELECT rival, count(user_id) AS n_users, count(*) FILTER (difference < 0) AS n_better,
       count(*) FILTER (difference > 0) AS n_worse, avg(difference) AS mean_difference,
       stddev_samp(difference) / sqrt(count(*)) AS std_error
FROM (SELECT unnest(['global', 'user_mean', 'item_mean']) AS rival) LEFT JOIN differences USING (rival) GROUP BY ALL"""
