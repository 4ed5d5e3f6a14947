"""The simple predictors, as column expressions over model features and as functions of (train, pairs)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import (
    POPULARITY_EXPONENT,
    damp_prediction,
    popularity_factor,
    to_rating,
)
from halfstar.operators.prediction.model import BaselineModel, with_totals
from halfstar.operators.statistics.means import merge_totals, totals
from halfstar.plans.scratch import materialize_if_large

CONSTANT_RATING = 3.0
MAIN_METHODS = ("global", "user_mean", "item_mean", "baseline")
ALL_METHODS = ("constant", *MAIN_METHODS, "baseline_cold_zero")


def prediction(method: str) -> Column:
    """Return the prediction expression for `method` over the output of `BaselineModel.describe`.

    Missing statistics fall back to the global mean. For 'baseline' this includes an unseen item's deviation, which
    yields predictions far above five stars; 'baseline_cold_zero' predicts the user's mean for such items instead.
    """
    match method:
        case "constant":
            return F.lit(CONSTANT_RATING)
        case "global":
            return F.col("global_mean")
        case "user_mean" | "item_mean":
            return F.coalesce(method, "global_mean")
        case "baseline":
            return to_rating(
                F.coalesce("item_deviation", "global_mean"), prediction("user_mean")
            )
        case "baseline_cold_zero":
            return to_rating(
                F.coalesce("item_deviation", F.lit(0.0)), prediction("user_mean")
            )
    raise ValueError(f"Unknown method {method!r}; choose one of {ALL_METHODS}")


def popular_score(exponent: Column | float = POPULARITY_EXPONENT) -> Column:
    """Return the baseline prediction, damped for rarely rated items. Unseen items get null."""
    return damp_prediction(
        prediction("baseline"),
        popularity_factor(F.col("item_ratings"), F.col("most_ratings"), exponent),
    )


def predict(train: DataFrame, pairs: DataFrame, method: str = "baseline") -> DataFrame:
    """Add a `prediction` column to `pairs` using the given method."""
    return attach_method_features(method, train, pairs).select(
        *pairs.columns, prediction(method).alias("prediction")
    )


def attach_method_features(
    method: str, train: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add features like `BaselineModel.describe`, fitting only the statistics that `method` needs."""
    if method.startswith("baseline"):
        return BaselineModel.fit(train).describe(pairs)
    global_stats = totals(train)
    if method in ("user_mean", "item_mean"):
        entity = method.removesuffix("_mean")
        entity_stats = materialize_if_large(totals(train, f"{entity}_id"))
        pairs = with_totals(pairs, entity_stats, entity)
        global_stats = merge_totals(entity_stats)
    return pairs.withColumn("global_mean", global_stats.select("mean_rating").scalar())
