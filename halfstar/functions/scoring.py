"""Expressions for normalized deviations, popularity damping and ranking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.validity import MAX_RATING, MIN_RATING, PAIR_KEYS

POPULARITY_EXPONENT = 1 / 16
LIKE_THRESHOLD = 4.0
DEFAULT_TOP_K = 5
DECIMALS = 9


def deviation_scale(rating: Column, mean: Column) -> Column:
    """Return the distance from `mean` to the scale bound in the direction of `rating`, or 1 if `rating` equals `mean`."""
    return (
        F.when(rating > mean, MAX_RATING - mean)
        .when(rating < mean, mean - MIN_RATING)
        .otherwise(1.0)
    )


def to_deviation(rating: Column, mean: Column) -> Column:
    """Convert a rating to its deviation from the user's mean, normalized to [-1, 1]."""
    return (rating - mean) / deviation_scale(rating, mean)


def to_rating(deviation: Column, mean: Column) -> Column:
    """Invert `to_deviation`. The result is not clamped, so a deviation beyond 1 gives an out-of-range rating."""
    return mean + deviation * deviation_scale(mean + deviation, mean)


def clamp_to_scale(rating: Column) -> Column:
    """Clamp a rating to [1, 5], preserving nulls."""
    return (
        F.when(rating < MIN_RATING, MIN_RATING)
        .when(rating > MAX_RATING, MAX_RATING)
        .otherwise(rating)
    )


def popularity_factor(
    n_ratings: Column, max_count: Column, exponent: Column | float = POPULARITY_EXPONENT
) -> Column:
    """Return the damping factor: 1 for the most rated item, decaying slowly for items with fewer ratings."""
    return F.pow(n_ratings / max_count, exponent)


def damp_prediction(prediction: Column, factor: Column) -> Column:
    """Scale a prediction by `factor`, with `MIN_RATING` as the lower bound. Returns null if the factor is null."""
    damped = prediction * factor
    return F.when(damped < MIN_RATING, MIN_RATING).otherwise(damped)


def round_score(score: Column | str) -> Column:
    """Round off floating-point noise caused by parallel summation order, so that tied scores compare equal."""
    return F.round(score, DECIMALS)


def ranking_order(
    score_col: str = "score", tiebreak_col: str = "item_id"
) -> list[Column]:
    """Return the sort order for all ranked lists: score descending after `round_score`, then id ascending."""
    # F.round goes through BigDecimal, which is slow. Plain arithmetic matches it except near midpoints or overflow.
    scaled = F.col(score_col) * 10**DECIMALS
    use_rint = (F.abs(scaled) < 1e12) & (F.abs(scaled - F.rint(scaled)) < 0.499)
    return [
        F.when(use_rint, F.rint(scaled) / 10**DECIMALS)
        .otherwise(round_score(score_col))
        .desc(),
        F.col(tiebreak_col),
    ]


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct (user_id, item_id) pairs with a rating of at least `LIKE_THRESHOLD`. Expects valid ratings."""
    return (
        ratings.filter(F.col("rating") >= LIKE_THRESHOLD).select(*PAIR_KEYS).distinct()
    )


def pair_fold(n_folds: int) -> Column:
    """Compute (user_id + item_id) modulo `n_folds` without overflow. All rows of a pair get the same fold."""
    return F.pmod(
        F.col("user_id") % n_folds + F.col("item_id") % n_folds, F.lit(n_folds)
    ).cast("int")
