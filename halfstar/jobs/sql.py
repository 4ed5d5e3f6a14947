"""DuckDB reference queries for testing the Parquet table jobs."""

from halfstar.functions.sql import RANKING_ORDER, MODEL, POPULARITY_SCORE, TRAIN
from halfstar.operators.history.sql import LATEST_RATINGS, UPSERT_RATING_CHANGES

_TRAIN_RECOMMENDATIONS = f"""{MODEL},
scored AS (
    SELECT user_id, item_id, {POPULARITY_SCORE} AS score
    FROM (SELECT * FROM users, items, overall)
    SEMI JOIN movies USING (item_id) ANTI JOIN train USING (user_id, item_id))
SELECT *, row_number() OVER (PARTITION BY user_id {RANKING_ORDER}) AS rank FROM scored QUALIFY rank <= 5"""

RECOMMENDATION_RELEASE_JOB = f"""
WITH earlier AS (WITH train AS ({LATEST_RATINGS}), {_TRAIN_RECOMMENDATIONS}),
later AS (WITH train AS ({UPSERT_RATING_CHANGES}), {_TRAIN_RECOMMENDATIONS})
SELECT user_id, item_id, title,
       CASE WHEN earlier.rank IS NULL THEN 'entered' WHEN later.rank IS NULL THEN 'left'
            WHEN earlier.rank = later.rank THEN 'kept' ELSE 'moved' END AS list_change,
       earlier.rank AS rank_before, later.rank AS rank_after, earlier.score AS score_before, later.score AS score_after
FROM earlier FULL JOIN later USING (user_id, item_id) LEFT JOIN movies USING (item_id)"""

CATALOG_MERGE_JOB = rf"""
WITH {TRAIN},
entries AS (
    SELECT item_id, title, count(rating) AS n_before, sum(rating) AS stars,
           upper(replace(nfc_normalize(trim(regexp_replace(title, '[\x00-\x20]+', ' ', 'g'), ' ')), 'ß', 'ss')) AS name
    FROM movies LEFT JOIN train USING (item_id) GROUP BY item_id, title)
SELECT item_id, min(item_id) OVER same AS canonical_id, arg_min_null(title, item_id) OVER same AS canonical_title,
       count(*) OVER same AS n_entries, n_before, (sum(n_before) OVER same)::BIGINT AS n_after,
       sum(stars) OVER same / sum(n_before) OVER same AS mean_rating
FROM entries WINDOW same AS (PARTITION BY name, CASE WHEN coalesce(name, '') = '' THEN item_id END)"""
