"""Detect rating manipulation. The models count every row, so repeat votes give a user extra weight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import round_score
from halfstar.functions.validity import MAX_RATING, MIN_RATING, PAIR_KEYS
from halfstar.operators.statistics.means import totals
from halfstar.plans.joins import lookup_join
from halfstar.plans.scratch import materialize_if_large

MIN_REPEATS = 2
MIN_EXTREME_SHARE = 0.9
MIN_DISAGREEMENT = 1.0


def compute_repeat_vote_impact(ratings: DataFrame) -> DataFrame:
    """For each item with repeat votes, compare its raw mean rating with the mean that weights all users equally.

    In `fair_mean`, each user contributes their mean rating of the item. `shift` is the bias from repeats, in stars.
    """
    items = totals(ratings, *PAIR_KEYS).groupBy("item_id")
    items = items.agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.count("*").alias("n_raters"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
        F.avg("mean_rating").alias("fair_mean"),
    )
    return items.filter("n_ratings > n_raters").withColumn(
        "shift", F.col("mean_rating") - F.col("fair_mean")
    )


def flag_suspect_raters(
    ratings: DataFrame,
    min_repeats: int = MIN_REPEATS,
    min_extreme_share: float = MIN_EXTREME_SHARE,
    min_disagreement: float = MIN_DISAGREEMENT,
) -> DataFrame:
    """Return three ballot-stuffing indicators per user, setting `is_suspect` if all three reach their thresholds.

    `n_repeats` counts the user's ratings beyond the first per item, and `extreme_share` is the fraction of ratings at
    either end of the scale. `dissent` is the mean absolute difference, in stars, between the user's rating of an item
    and the other raters' mean. It is null if none of the user's items has another rater.
    """
    pairs = ratings.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("n_ratings"),
        F.count_if(F.col("rating").isin(MIN_RATING, MAX_RATING)).alias("n_extreme"),
        F.avg("rating").alias("voice"),
    )
    pairs = materialize_if_large(pairs)
    items = pairs.groupBy("item_id").agg(
        F.count("*").alias("n_raters"), F.sum("voice").alias("all_voices")
    )
    leave_one_out_mean = F.try_divide(
        F.col("all_voices") - F.col("voice"), F.col("n_raters") - 1
    )
    users = lookup_join(pairs, materialize_if_large(items), "item_id").groupBy(
        "user_id"
    )
    users = users.agg(
        F.sum("n_ratings").alias("n_ratings"),
        (F.sum("n_ratings") - F.count("*")).alias("n_repeats"),
        (F.sum("n_extreme") / F.sum("n_ratings")).alias("extreme_share"),
        F.avg(F.abs(F.col("voice") - leave_one_out_mean)).alias("dissent"),
    )
    is_suspect = (
        (F.col("n_repeats") >= min_repeats)
        & (F.col("extreme_share") >= min_extreme_share)
        & (round_score(F.zeroifnull("dissent")) >= min_disagreement)
    )
    return users.withColumn("is_suspect", is_suspect)
