"""Global, per-user and per-item mean ratings, and their spread."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.reshape import explode_entities, add_placeholder_rows
from halfstar.functions.scoring import DECIMALS
from halfstar.functions.times import month_start
from halfstar.plans.joins import KeyDistribution, lookup_join
from halfstar.plans.scratch import materialize_if_large

TOLERANCE = 0.5
# Round off only floating-point error, so that a distance of exactly the tolerance compares equal to it.
_EXACT_DECIMALS = 13


def totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute n_ratings, rating_sum and mean_rating grouped by `keys`, or as a single row if there are no keys."""
    return merge_totals(
        ratings.select(
            *keys, F.lit(1).alias("n_ratings"), F.col("rating").alias("rating_sum")
        ),
        *keys,
    )


def merge_totals(partial_totals: DataFrame, *keys: str) -> DataFrame:
    """Merge partial n_ratings and rating_sum aggregates into `totals` grouped by `keys`."""
    sums = partial_totals.groupBy(*keys).agg(
        F.zeroifnull(F.sum("n_ratings")).alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return sums.withColumn("mean_rating", F.try_divide("rating_sum", "n_ratings"))


def compute_entity_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute `totals` for every user and item in a single pass, grouped by `keys` and (entity, entity_id)."""
    return totals(
        ratings.select(*keys, "rating", explode_entities()),
        *keys,
        "entity",
        "entity_id",
    )


def with_placeholder_entities(entities: DataFrame) -> DataFrame:
    """Add null-filled 'user' and 'item' rows, so that grouping by entity returns both groups even for empty input."""
    return add_placeholder_rows(
        entities, F.explode(F.lit(["user", "item"])).alias("entity")
    )


def find_entities_near_global_mean(
    ratings: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the users and items whose mean differs from the global mean by strictly less than `tolerance`."""
    means = _with_global_mean(compute_entity_totals(ratings))
    within_tolerance = means.filter(_is_near_global_mean(tolerance, _EXACT_DECIMALS))
    return within_tolerance.select("entity", "entity_id", "mean_rating", "global_mean")


def profile(ratings: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Summarize the spread of user and item means around the global mean.

    Always returns two rows, for entity 'user' and 'item'. Unlike `global_mean`, `avg_mean` weights each id equally.
    """
    return profile_from_totals(compute_entity_totals(ratings), tolerance)


def profile_from_totals(
    entity_totals: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute `profile` from the precomputed output of `compute_entity_totals`."""
    means = with_placeholder_entities(_with_global_mean(entity_totals))
    return _summarize(
        means, ["entity"], _is_near_global_mean(tolerance, _EXACT_DECIMALS)
    )


def profile_by_month(ratings: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Compute a separate `profile` for each calendar month, excluding rows with a null timestamp."""
    dated_ratings = ratings.filter("rated_at IS NOT NULL").withColumn(
        "month_start", month_start("rated_at")
    )
    monthly_means = materialize_if_large(
        totals(dated_ratings, "month_start").selectExpr(
            "month_start", "mean_rating AS global_mean"
        )
    )
    means = lookup_join(
        compute_entity_totals(dated_ratings, "month_start"),
        monthly_means,
        KeyDistribution(dated_ratings, "month_start"),
    )
    return _summarize(
        means, ["month_start", "entity"], _is_near_global_mean(tolerance, DECIMALS)
    )


def build_profile_record(profile_stats: DataFrame) -> DataFrame:
    """Pivot a `profile` into one nested row: n_ratings, global_mean, and a struct each for `users` and `items`."""
    stats_struct = F.struct(
        "n_ids", "min_mean", "max_mean", "avg_mean", "close_ratio", "all_close"
    )
    entity_cols = [
        F.max(F.when(F.col("entity") == entity, stats_struct)).alias(f"{entity}s")
        for entity in ("user", "item")
    ]
    return profile_stats.agg(
        F.max("n_ratings").alias("n_ratings"),
        F.max("global_mean").alias("global_mean"),
        *entity_cols,
    )


def _with_global_mean(entity_totals: DataFrame) -> DataFrame:
    # Every rating is counted twice, once for its user and once for its item, so the mean is unaffected.
    return entity_totals.withColumn(
        "global_mean", merge_totals(entity_totals).select("mean_rating").scalar()
    )


def _is_near_global_mean(tolerance: float, decimals: int) -> Column:
    return (
        F.round(F.abs(F.col("mean_rating") - F.col("global_mean")), decimals)
        < tolerance
    )


def _summarize(means: DataFrame, keys: Sequence[str], is_close: Column) -> DataFrame:
    grouped = means.withColumn("is_close", is_close).groupBy(*keys)
    return grouped.agg(
        F.zeroifnull(F.sum("n_ratings")).alias("n_ratings"),
        F.count("entity_id").alias("n_ids"),
        F.max("global_mean").alias("global_mean"),
        F.min("mean_rating").alias("min_mean"),
        F.max("mean_rating").alias("max_mean"),
        F.avg("mean_rating").alias("avg_mean"),
        F.avg(F.col("is_close").cast("double")).alias("close_ratio"),
        F.bool_and("is_close").alias("all_close"),
    )
