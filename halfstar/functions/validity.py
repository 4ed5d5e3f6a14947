"""Validation predicates for ratings, predictions and change-feed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_RATING = 1.0
MAX_RATING = 5.0
PAIR_KEYS = ["user_id", "item_id"]


def is_valid_rating(rating: Column) -> Column:
    """True if the rating is in [1, 5]. False for null and NaN."""
    return rating.isNotNull() & rating.between(MIN_RATING, MAX_RATING)


def is_finite(value: Column) -> Column:
    """True unless the value is null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def has_pair_keys() -> Column:
    """True if both `user_id` and `item_id` are non-null."""
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def is_valid_prediction() -> Column:
    """True if the row has non-null keys and a finite `prediction`."""
    return has_pair_keys() & is_finite(F.col("prediction"))


def is_rating_update() -> Column:
    """True if the change-feed row sets a valid rating and has non-null keys and timestamp."""
    return _is_change("rate") & is_valid_rating(F.col("rating"))


def is_removal() -> Column:
    """True if the change-feed row deletes a rating and has non-null keys and timestamp."""
    return _is_change("remove")


def is_valid_change() -> Column:
    """True if the change-feed row is a rating update or removal. Never null, so its negation selects all other rows."""
    return is_rating_update() | is_removal()


def _is_change(kind: str) -> Column:
    return (
        has_pair_keys()
        & F.col("changed_at").isNotNull()
        & F.col("change_kind").eqNullSafe(kind)
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null keys and an in-range rating, for statistics and models. Does not deduplicate."""
    return ratings.filter(has_pair_keys() & is_valid_rating(F.col("rating")))
