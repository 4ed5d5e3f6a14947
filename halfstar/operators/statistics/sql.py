"""DuckDB reference queries used to test the exact statistics."""

from halfstar.functions.sql import UNNEST_ENTITIES, TRAIN

_ENTITY_MEANS = f"""entity_means AS (
    SELECT entity, entity_id, avg(rating) AS mean_rating, (SELECT avg(rating) FROM train) AS global_mean
    FROM (SELECT rating, {UNNEST_ENTITIES} FROM train) GROUP BY entity, entity_id)"""
_PROFILE_AGGREGATES = """
    count(entity_id) AS n_ids, max(global_mean) AS global_mean, min(mean_rating) AS min_mean,
    max(mean_rating) AS max_mean, avg(mean_rating) AS avg_mean, avg(is_close::INT) AS close_ratio,
    bool_and(is_close) AS all_close"""
_DURATIONS = "(SELECT run_id, method_name, if(isfinite(duration_us), duration_us, NULL) AS us FROM method_timings)"

# CTEs that compute the rating profile of the `train` table.
PROFILE = f"""{_ENTITY_MEANS},
profile AS (
    SELECT entity, (SELECT count(*) FROM train) AS n_ratings, {_PROFILE_AGGREGATES}
    FROM (VALUES ('user'), ('item')) AS entities (entity)
    LEFT JOIN (SELECT *, abs(mean_rating - global_mean) < 0.5 AS is_close FROM entity_means) USING (entity)
    GROUP BY entity)"""

GLOBAL_MEAN = f"WITH {TRAIN} SELECT avg(rating) AS global_mean FROM train"

USER_MEANS = f"WITH {TRAIN} SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM train GROUP BY ALL"

ITEM_MEANS = f"""
WITH {TRAIN}
SELECT item_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM train LEFT JOIN movies USING (item_id) GROUP BY ALL"""

NEAR_GLOBAL_MEAN = f"WITH {TRAIN}, {_ENTITY_MEANS} FROM entity_means WHERE abs(mean_rating - global_mean) < 0.5"

RATING_PROFILE = f"WITH {TRAIN}, {PROFILE} SELECT * FROM profile"

MONTHLY_RATING_PROFILE = f"""
WITH {TRAIN},
dated AS (SELECT *, date_trunc('month', rated_at)::DATE AS month_start FROM train WHERE rated_at IS NOT NULL),
months AS (SELECT month_start, count(*) AS n_ratings, avg(rating) AS global_mean FROM dated GROUP BY ALL),
means AS (
    SELECT month_start, entity, entity_id, avg(rating) AS mean_rating
    FROM (SELECT *, {UNNEST_ENTITIES} FROM dated) GROUP BY ALL)
SELECT month_start, entity, n_ratings, {_PROFILE_AGGREGATES}
FROM (SELECT *, round(abs(mean_rating - global_mean), 9) < 0.5 AS is_close FROM means JOIN months USING (month_start))
GROUP BY ALL"""

ITEM_COUNTS = (
    f"WITH {TRAIN} SELECT item_id, count(*) AS n_ratings FROM train GROUP BY ALL"
)

ITEM_COUNT_STATS = f"""
SELECT count(*) AS n_items, min(n_ratings) AS min_n, max(n_ratings) AS max_n, avg(n_ratings) AS avg_n,
       stddev_pop(n_ratings) AS stddev_n
FROM ({ITEM_COUNTS})"""

ITEM_POPULARITY_CURVE = f"""
SELECT item_id, n_ratings, row_number() OVER by_count AS popularity_rank,
       sum(n_ratings) OVER by_count / sum(n_ratings) OVER () AS cumulative_share,
       pow(n_ratings / max(n_ratings) OVER (), 0.0625) AS popularity_factor
FROM ({ITEM_COUNTS}) WINDOW by_count AS (ORDER BY n_ratings DESC, item_id)"""

TIMING_SUMMARY = f"""
SELECT run_id, method_name, count(us) AS n_timings, min(us) AS min_us, max(us) AS max_us, avg(us) AS avg_us,
       stddev_pop(us) AS stddev_us
FROM {_DURATIONS} GROUP BY ALL"""

TIMING_RATIO = f"""
SELECT run_id, avg(us) FILTER (method_name = 'baseline') AS baseline_us,
       avg(us) FILTER (method_name = 'global') AS global_us, baseline_us / nullif(global_us, 0) AS ratio
FROM {_DURATIONS} GROUP BY run_id"""
