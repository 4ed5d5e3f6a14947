"""Learned-model queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scoring import pair_fold, round_score
from halfstar.functions.validity import PAIR_KEYS, filter_valid_ratings
from halfstar.operators.factors.implicit import recommend_next_items
from halfstar.plans.joins import broadcast_if_small
from halfstar.plans.scratch import materialize_if_large
from halfstar.sources.datasets import load, load_test, load_train


def implicit_feedback_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five movies that each user is most likely to rate next, flagging hits in the holdout set."""
    recommendations = recommend_next_items(load_train(spark, data_dir))
    holdout_pairs = load(spark, data_dir, "holdout_ratings").select(
        *PAIR_KEYS, F.lit(True).alias("is_hit")
    )
    return recommendations.join(holdout_pairs, PAIR_KEYS, "left").select(
        *recommendations.columns, F.col("is_hit").isNotNull().alias("is_hit")
    )
