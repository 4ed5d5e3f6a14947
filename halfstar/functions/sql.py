"""Shared SQL fragments for the brute-force DuckDB reference implementations of the queries."""

VALID_RATING_FILTER = (
    "user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5"
)
TRAIN = f"train AS (SELECT * FROM ratings WHERE {VALID_RATING_FILTER})"
TEST = f"test AS (SELECT * FROM holdout_ratings WHERE {VALID_RATING_FILTER})"
PREDICTIONS = """predictions AS (
    SELECT * FROM outside_scores WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(prediction))"""
CHANGES = """changes AS (
    SELECT DISTINCT * FROM rating_changes
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND changed_at IS NOT NULL
      AND (change_kind = 'remove' OR (change_kind = 'rate' AND rating BETWEEN 1 AND 5)))"""
RATING_UPDATES = (
    f"{CHANGES}, votes AS (SELECT * FROM changes WHERE change_kind = 'rate')"
)
RANKING_ORDER = "ORDER BY round(score, 9) DESC, item_id"


def deviation_sql(rating: str, mean: str) -> str:
    """Return SQL that converts a rating to a normalized deviation."""
    return f"""(CASE WHEN {rating} > {mean} THEN ({rating} - {mean}) / (5 - {mean})
                     WHEN {rating} < {mean} THEN ({rating} - {mean}) / ({mean} - 1) ELSE 0 END)"""


def rating_sql(deviation: str, mean: str) -> str:
    """Return SQL that converts a normalized deviation to a rating."""
    return f"({mean} + {deviation} * CASE WHEN {deviation} > 0 THEN 5 - {mean} ELSE {mean} - 1 END)"


# CTEs that fit the baseline model on the `train` table.
MODEL = f"""
overall AS (
    SELECT avg(rating) AS g, (SELECT max(n) FROM (SELECT count(*) AS n FROM train GROUP BY item_id)) AS most
    FROM train),
users AS (SELECT user_id, count(*) AS c, avg(rating) AS m FROM train GROUP BY ALL),
items AS (
    SELECT item_id, count(*) AS n, avg(rating) AS item_mean, avg({deviation_sql("rating", "m")}) AS d
    FROM train JOIN users USING (user_id) GROUP BY ALL)"""
MODEL_JOINS = "LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id) JOIN overall ON true"
BASELINE = rating_sql("coalesce(d, g)", "coalesce(m, g)")
BASELINE_COLD_ZERO = rating_sql("coalesce(d, 0)", "coalesce(m, g)")
POPULARITY_SCORE = (
    f"(CASE WHEN n > 0 THEN greatest(1, {BASELINE} * pow(n / most, 0.0625)) END)"
)
UNNEST_METHODS = f"""
    unnest(['global', 'user_mean', 'item_mean', 'baseline']) AS method,
    unnest([g, coalesce(m, g), coalesce(item_mean, g), {BASELINE}]) AS prediction"""
UNNEST_LISTS = f"unnest(['plain', 'popular']) AS list_name, unnest([{BASELINE}, {POPULARITY_SCORE}]) AS score"
UNNEST_ENTITIES = (
    "unnest(['user', 'item']) AS entity, unnest([user_id, item_id]) AS entity_id"
)
