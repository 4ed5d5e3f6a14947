"""DuckDB reference SQL for testing the exact similarity queries."""

from halfstar.functions.sql import RANKING_ORDER, TRAIN, deviation_sql, rating_sql
from halfstar.sources.sql import PARSED_LINES, PARSED_SHEET


def _build_deviations_sql(ratings_table: str) -> str:
    return f"""(
    SELECT user_id, item_id, m, {deviation_sql("r", "m")} AS e
    FROM (SELECT user_id, item_id, avg(rating) AS r FROM {ratings_table} GROUP BY ALL)
    JOIN (SELECT user_id, avg(rating) AS m FROM {ratings_table} GROUP BY ALL) USING (user_id))"""


_ITEM_PAIRS = f"""
{TRAIN}, tastes AS {_build_deviations_sql("train")},
units AS (SELECT *, e / nullif(sqrt(sum(e * e) OVER (PARTITION BY item_id)), 0) AS w FROM tastes),
item_pairs AS (
    SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS n_common, round(sum(a.w * b.w), 9) AS similarity
    FROM units AS a JOIN units AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL HAVING n_common >= 3 AND similarity > 0)"""

SIMILAR_ITEMS = f"""
WITH {_ITEM_PAIRS}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id)::INT AS rank,
       similar_item_id, n_common, similarity
FROM item_pairs QUALIFY rank <= 5"""

PREDICT_ITEM_NEIGHBOURS = f"""
WITH {_ITEM_PAIRS},
also_rated AS MATERIALIZED (
    SELECT user_id, asked.item_id, tastes.item_id AS similar_item_id, e
    FROM holdout_ratings AS asked JOIN tastes USING (user_id)),
neighbours AS (
    SELECT user_id, item_id, similarity, e FROM also_rated JOIN item_pairs USING (item_id, similar_item_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY similarity DESC, similar_item_id) <= 20),
opinions AS (
    SELECT user_id, item_id, count(e)::INT AS n_neighbours, coalesce(sum(similarity * e) / sum(similarity), 0) AS w
    FROM holdout_ratings LEFT JOIN neighbours USING (user_id, item_id) GROUP BY ALL)
SELECT user_id, item_id, n_neighbours, {rating_sql("w", "coalesce(m, (SELECT avg(rating) FROM train))")} AS prediction
FROM opinions LEFT JOIN (SELECT DISTINCT user_id, m FROM tastes) USING (user_id)"""

RECOMMEND_FROM_TASTE_NEIGHBOURS = f"""
WITH {PARSED_LINES}, {PARSED_SHEET}, tastes AS {_build_deviations_sql("delivered")}, own AS {_build_deviations_sql("sheet_rated")},
compared AS (
    SELECT tastes.user_id, sqrt(sum(tastes.e * tastes.e) * (SELECT sum(e * e) FROM own)) AS lengths,
           sum(tastes.e * own.e) AS dot
    FROM tastes LEFT JOIN own USING (item_id) GROUP BY tastes.user_id),
nearest AS (
    SELECT user_id, round(dot / nullif(lengths, 0), 9) AS similarity
    FROM compared WHERE similarity > 0 ORDER BY similarity DESC, user_id LIMIT 50),
opinions AS (
    SELECT item_id, count(*)::INT AS n_neighbours, sum(similarity * e) / (SELECT sum(similarity) FROM nearest) AS w
    FROM tastes JOIN nearest USING (user_id) ANTI JOIN own USING (item_id) GROUP BY item_id)
SELECT row_number() OVER ({RANKING_ORDER})::INT AS rank, item_id, n_neighbours, score
FROM (SELECT *, {rating_sql("w", "(SELECT max(m) FROM own)")} AS score FROM opinions) QUALIFY rank <= 5"""
