"""DuckDB reference SQL for testing the recommendation queries. Scores every candidate by brute force."""

from halfstar.functions.sql import (
    BASELINE,
    RANKING_ORDER,
    UNNEST_LISTS,
    MODEL,
    POPULARITY_SCORE,
    PREDICTIONS,
    VALID_RATING_FILTER,
    TEST,
    TRAIN,
    MODEL_JOINS,
)


def _build_recommendations_sql(score_expr: str) -> str:
    return f"""
WITH {TRAIN}, {MODEL},
scored AS (
    SELECT user_id, item_id, {score_expr} AS score
    FROM users JOIN movies ON true ANTI JOIN train USING (user_id, item_id)
    LEFT JOIN items USING (item_id) JOIN overall ON true),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id {RANKING_ORDER})::INT AS rank
    FROM scored WHERE score IS NOT NULL QUALIFY rank <= 5)
SELECT user_id, rank, item_id, title, score FROM ranked JOIN movies USING (item_id)"""


RECOMMEND_FOR_USERS = _build_recommendations_sql(BASELINE)

RECOMMEND_POPULAR_FOR_USERS = _build_recommendations_sql(POPULARITY_SCORE)

_LISTS = f"""lists AS (
    SELECT 'plain' AS list_name, * FROM ({RECOMMEND_FOR_USERS})
    UNION ALL SELECT 'popular', * FROM ({RECOMMEND_POPULAR_FOR_USERS}))"""

TOP_SCORES_WITH_TITLES = f"""
WITH {PREDICTIONS}
SELECT model_name, user_id, row_number() OVER (PARTITION BY model_name, user_id {RANKING_ORDER})::INT AS rank,
       item_id, title, score
FROM (SELECT *, prediction AS score FROM predictions) LEFT JOIN movies USING (item_id) QUALIFY rank <= 5"""

POPULARITY_ADJUST_SCORES = f"""
WITH {TRAIN}, {MODEL}, {PREDICTIONS}
SELECT model_name, user_id, item_id, prediction, n AS n_ratings,
       greatest(1, prediction * pow(n / most, 0.0625)) AS score
FROM predictions JOIN items USING (item_id) JOIN overall ON true"""

RECOMMEND_FOR_SHEETS = f"""
WITH sheet_rated AS (SELECT user_id, item_id, rating FROM sheet_entries WHERE {VALID_RATING_FILTER}),
train AS (SELECT user_id, item_id, rating FROM ratings WHERE {VALID_RATING_FILTER} UNION ALL FROM sheet_rated), {MODEL},
candidates AS (
    SELECT user_id, item_id FROM sheet_entries WHERE item_id IS NOT NULL
    EXCEPT SELECT user_id, item_id FROM sheet_rated)
SELECT user_id, list_name, row_number() OVER (PARTITION BY user_id, list_name {RANKING_ORDER})::INT AS rank,
       item_id, title, score
FROM (SELECT user_id, item_id, {UNNEST_LISTS} FROM candidates {MODEL_JOINS}) LEFT JOIN movies USING (item_id)
WHERE list_name = 'plain' OR score IS NOT NULL QUALIFY rank <= 5"""

RECOMMEND_FOR_ANONYMOUS = f"""
WITH {TRAIN}, {MODEL}, candidates AS (SELECT NULL::BIGINT AS user_id, * FROM movies)
SELECT list_name, row_number() OVER (PARTITION BY list_name {RANKING_ORDER})::INT AS rank, item_id, title, score
FROM (SELECT item_id, title, {UNNEST_LISTS} FROM candidates {MODEL_JOINS}) WHERE score IS NOT NULL QUALIFY rank <= 5"""

RANKING_QUALITY = f"""
WITH {TRAIN}, {TEST}, {_LISTS},
per_user AS (
    SELECT list_name, user_id, count(*) AS n_liked, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM (FROM test SEMI JOIN train USING (user_id) WHERE rating >= 4)
    JOIN (SELECT unnest(['plain', 'popular']) AS list_name) ON true
    LEFT JOIN lists USING (list_name, user_id, item_id) GROUP BY ALL)
SELECT list_name, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits, avg(hits / 5) AS precision_at_5,
       avg(hits / n_liked) AS recall_at_5,
       avg(gain / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(5, n_liked))])) AS ndcg_at_5
FROM (SELECT unnest(['plain', 'popular']) AS list_name) LEFT JOIN per_user USING (list_name) GROUP BY ALL"""

RECOMMENDATION_EXPOSURE = f"""
WITH {TRAIN}, {MODEL}, {_LISTS}
SELECT list_name, item_id, count(*) AS n_users, count(*) FILTER (rank = 1) AS n_first, avg(rank) AS mean_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY list_name) AS slot_share, coalesce(n, 0) AS n_ratings
FROM lists LEFT JOIN items USING (item_id) GROUP BY list_name, item_id, n"""

POPULARITY_EXPONENT_SWEEP = f"""
WITH {TRAIN}, {TEST}, {MODEL},
exponents AS (SELECT unnest([0, 0.03125, 0.0625, 0.125, 0.25])::DOUBLE AS exponent),
scored AS (
    SELECT *, greatest(1, {BASELINE} * pow(n / most, exponent)) AS score
    FROM test {MODEL_JOINS} JOIN exponents ON true WHERE d IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY exponent, user_id {RANKING_ORDER}) = 1 AS is_pick FROM scored)
SELECT exponent, count(rating) AS n_test, avg(abs(rating - score)) AS mae, avg(rating) FILTER (is_pick) AS pick_rating,
       avg(n) FILTER (is_pick) AS pick_popularity
FROM exponents LEFT JOIN ranked USING (exponent) GROUP BY ALL"""
