"""Detect spikes in a movie's daily rating volume, such as those caused by a voting campaign."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.statistics.means import merge_totals, totals
from halfstar.plans.joins import KeyDistribution, lookup_join
from halfstar.plans.scratch import materialize, materialize_if_large

_ITEM_DAY_KEYS = ["item_id", "day"]


def find_bursts(
    ratings: DataFrame, min_ratings: int = 10, factor: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Return (item_id, first_day, last_day, n_ratings, n_users, mean_rating, normal_mean) for each run of burst days.

    On a burst day, an item's rating count is at least `min_ratings` and at least `factor` times its daily average over
    the preceding `lookback_days`, including days with no ratings. The dataset's first `lookback_days` lack a full
    lookback window and are never flagged. `normal_mean` is the item's mean rating outside all of its bursts.
    Ratings with a null timestamp are excluded.
    """
    dated = ratings.filter("rated_at IS NOT NULL").withColumn(
        "day", F.col("rated_at").cast("date")
    )
    daily_totals = materialize(totals(dated, *_ITEM_DAY_KEYS))
    # Window partitions hold one row per day, so heavily rated items do not cause skew.
    item_window = Window.partitionBy("item_id").orderBy(F.unix_date("day"))
    n_recent = F.zeroifnull(
        F.sum("n_ratings").over(item_window.rangeBetween(-lookback_days, -1))
    )
    has_full_lookback = (
        F.datediff("day", daily_totals.agg(F.min("day")).scalar()) >= lookback_days
    )
    is_spike = (F.col("n_ratings") >= min_ratings) & (
        F.col("n_ratings") * lookback_days >= factor * n_recent
    )
    flagged = materialize_if_large(
        daily_totals.withColumn("is_burst", has_full_lookback & is_spike)
    )

    # Gaps and islands: the date minus its row number is constant across consecutive days and identifies the burst.
    burst_days = flagged.filter("is_burst").select(
        *_ITEM_DAY_KEYS,
        F.date_sub("day", F.row_number().over(item_window)).alias("burst")
    )
    distribution = KeyDistribution(
        dated, _ITEM_DAY_KEYS, counts=daily_totals.select(*_ITEM_DAY_KEYS, "n_ratings")
    )
    bursts = (
        lookup_join(dated, materialize_if_large(burst_days), distribution, "inner")
        .groupBy("item_id", "burst")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    normal_means = merge_totals(flagged.filter("NOT is_burst"), "item_id").selectExpr(
        "item_id", "mean_rating AS normal_mean"
    )
    return bursts.drop("burst").join(normal_means, "item_id", "left")
