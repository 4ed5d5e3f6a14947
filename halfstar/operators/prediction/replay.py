"""Point-in-time mean predictions, computed from the data available just before each rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.times import epoch_micros
from halfstar.plans.timeline import SUM, Timeline

_SCOPES = {"global": [], "user": ["user_id"], "item": ["item_id"]}


def predict_point_in_time(ratings: DataFrame) -> DataFrame:
    """Add the global, user and item means of all strictly earlier ratings. Rows with a null timestamp are dropped.

    Rows with equal timestamps never affect each other. Users or items with no prior ratings get the global prediction.
    """
    timeline = Timeline(
        ratings.filter("rated_at IS NOT NULL").withColumn(
            "_at", epoch_micros("rated_at")
        ),
        "_at",
    )
    events = timeline.events
    for scope, keys in _SCOPES.items():
        with_prior_totals = timeline.before(
            events, keys, SUM, _sum=F.col("rating"), _count=F.lit(1)
        )
        mean = F.col("_sum") / F.col("_count")
        events = with_prior_totals.withColumn(
            f"{scope}_prediction",
            F.coalesce(mean, "global_prediction") if keys else mean,
        )
        events = events.drop("_sum", "_count")
    return events.drop("_at", "time_slice")
