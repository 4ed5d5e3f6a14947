"""Item popularity statistics, based on row counts rather than distinct users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.scoring import POPULARITY_EXPONENT, popularity_factor
from halfstar.plans.joins import KeyDistribution, lookup_join
from halfstar.plans.ranking import with_row_numbers
from halfstar.plans.scratch import materialize, materialize_if_large


def count_per_item(ratings: DataFrame) -> DataFrame:
    """Return (item_id, n_ratings) for every rated item."""
    return ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings"))


def summarize_counts(ratings: DataFrame) -> DataFrame:
    """Return one row with the number of rated items and the min, max, mean and population stddev of their counts."""
    return count_per_item(ratings).agg(
        F.count("*").alias("n_items"),
        F.min("n_ratings").alias("min_n"),
        F.max("n_ratings").alias("max_n"),
        F.avg("n_ratings").alias("avg_n"),
        F.stddev_pop("n_ratings").alias("stddev_n"),
    )


def compute_popularity_curve(
    ratings: DataFrame, exponent: float = POPULARITY_EXPONENT
) -> DataFrame:
    """Rank all rated items by rating count, with the cumulative share of ratings and each item's damping factor."""
    counts = materialize(count_per_item(ratings))
    n_ratings = F.col("n_ratings")
    ranked = with_row_numbers(counts, [n_ratings.desc(), F.col("item_id")])
    # Tied items have consecutive ranks and each adds the same count, so work back from the last one's running total.
    running_total = (
        F.col("total_at_last") - (F.col("last_place") - F.col("place")) * n_ratings
    )
    return lookup_join(
        ranked,
        materialize_if_large(_compute_count_levels(counts)),
        KeyDistribution(counts, "n_ratings"),
    ).select(
        "item_id",
        "n_ratings",
        F.col("place").alias("popularity_rank"),
        (running_total / F.col("total")).alias("cumulative_share"),
        popularity_factor(n_ratings, F.col("most_ratings"), exponent).alias(
            "popularity_factor"
        ),
    )


def _compute_count_levels(counts: DataFrame) -> DataFrame:
    """Compute the last rank and running total per distinct count. N ratings have fewer than sqrt(2N) distinct counts."""
    levels = counts.groupBy("n_ratings").agg(
        F.count("*").alias("n_items"), F.sum("n_ratings").alias("n_rows")
    )
    cumulative_window = Window.orderBy(F.desc("n_ratings"))
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return levels.select(
        "n_ratings",
        F.sum("n_items").over(cumulative_window).alias("last_place"),
        F.sum("n_rows").over(cumulative_window).alias("total_at_last"),
        F.sum("n_rows").over(unbounded_window).alias("total"),
        F.max("n_ratings").over(unbounded_window).alias("most_ratings"),
    )
