"""DuckDB reference queries for testing the streaming jobs' output after all input has been processed."""

from halfstar.functions.sql import (
    BASELINE,
    RANKING_ORDER,
    UNNEST_ENTITIES,
    CHANGES,
    UNNEST_METHODS,
    MODEL,
    POPULARITY_SCORE,
    TRAIN,
    RATING_UPDATES,
    MODEL_JOINS,
)

STREAM_CURRENT_RATINGS = f"""
WITH {CHANGES}
SELECT user_id, item_id, change_id, changed_at, change_kind = 'remove' AS removed, if(removed, NULL, rating) AS rating
FROM changes QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY changed_at DESC, change_id DESC) = 1"""

STREAM_USER_ITEM_MEANS = f"""
SELECT entity, entity_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT rating, {UNNEST_ENTITIES} FROM ({STREAM_CURRENT_RATINGS}) WHERE NOT removed) GROUP BY ALL"""

STREAM_DAILY_RATINGS = f"""
WITH {RATING_UPDATES}
SELECT changed_at::DATE AS vote_day, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       avg(rating) FILTER (NOT late) AS mean_rating
FROM (SELECT *, arrived_at > changed_at + INTERVAL 24 HOUR AS late FROM votes) GROUP BY ALL"""

STREAM_TRENDING_ITEMS = f"""
WITH {RATING_UPDATES},
weeks AS (
    SELECT week_start, item_id, count(*) AS n_votes, avg(rating) AS mean_rating
    FROM (SELECT *, changed_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS week_start FROM votes) GROUP BY ALL)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY n_votes DESC, item_id)::INT AS rank,
       item_id, title, n_votes, mean_rating
FROM weeks LEFT JOIN movies USING (item_id) QUALIFY rank <= 5"""

STREAM_SCORE_REQUESTS = f"""
WITH {TRAIN}, {MODEL}
SELECT request_id, user_id, item_id, {BASELINE} AS prediction, {POPULARITY_SCORE} AS popular_score
FROM score_requests {MODEL_JOINS}"""

STREAM_ERROR_MONITOR = f"""
WITH {TRAIN}, {MODEL}, {RATING_UPDATES}
SELECT changed_at::DATE AS vote_day, method, count(*) AS n_votes, avg(abs(rating - prediction)) AS mae
FROM (SELECT *, {UNNEST_METHODS} FROM votes {MODEL_JOINS}) GROUP BY ALL"""

STREAM_REQUEST_FEEDBACK = f"""
WITH {RATING_UPDATES}
SELECT request_id, change_id, rating, changed_at
FROM score_requests AS asked LEFT JOIN votes ON votes.user_id = asked.user_id AND votes.item_id = asked.item_id
    AND changed_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at, change_id) = 1"""

STREAM_USER_RECOMMENDATIONS = f"""
WITH {TRAIN}, {MODEL}, {RATING_UPDATES},
given AS (SELECT user_id, item_id, rating FROM train UNION ALL SELECT user_id, item_id, rating FROM votes),
voters AS (SELECT user_id, avg(rating) AS m FROM given SEMI JOIN votes USING (user_id) GROUP BY ALL),
scored AS (
    SELECT user_id, item_id, {POPULARITY_SCORE} AS score
    FROM voters JOIN items ON true JOIN overall ON true ANTI JOIN given USING (user_id, item_id))
SELECT user_id, row_number() OVER (PARTITION BY user_id {RANKING_ORDER})::INT AS rank, item_id, score
FROM scored QUALIFY rank <= 5"""
