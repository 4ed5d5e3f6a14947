"""Next-item recommendations learned from user-item interactions, ignoring rating values.

This is the implicit-feedback model of Hu, Koren and Volinsky (2008): dot products are fitted to 1 for observed pairs,
which have a higher weight, and to 0 for all others. Unobserved pairs are never enumerated, as they contribute the
same matrix to every regression.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import DEFAULT_TOP_K
from halfstar.functions.validity import PAIR_KEYS
from halfstar.operators.factors.als import (
    RatingBlocks,
    Settings,
    Sides,
    starting_factors,
)
from halfstar.operators.factors.equations import Regression
from halfstar.operators.factors.search import top_dot_products
from halfstar.plans.scratch import materialize

DEFAULT_SETTINGS = Settings(penalty=50.0, sweeps=4)
CONFIDENCE = 10.0
PERSONALIZATION_WEIGHT = 0.3


def recommend_next_items(
    ratings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    personalization_weight: float = PERSONALIZATION_WEIGHT,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return (user_id, rank, item_id, score) for the `k` items that each user is most likely to rate next.

    Most users have too few ratings to rely on the factors alone, so the factor score is weighted by
    `personalization_weight`. The remaining weight goes to a baseline of user activity and item popularity.
    """
    interactions = materialize(ratings.select(*PAIR_KEYS).distinct())
    users, items = fit_implicit_als(interactions, settings)
    weighted_factors = F.transform(
        "factors", lambda factor: personalization_weight * factor
    )
    popularity = (
        (1 - personalization_weight)
        * F.col("n_ratings")
        / items.agg(F.sum("n_ratings")).scalar()
    )
    # Scale the appended user and item terms to roughly the magnitude of the factors to keep the top-k search fast.
    scale = items.agg(F.sum("n_ratings") / F.max("n_ratings")).scalar()
    users = users.withColumn(
        "factors", F.array_append("factors", F.col("n_ratings") / scale)
    )
    items = items.withColumn(
        "factors", F.array_append(weighted_factors, popularity * scale)
    )
    return top_dot_products(
        materialize(users), materialize(items), interactions, settings.n_factors + 1, k
    )


def fit_implicit_als(
    interactions: DataFrame, settings: Settings, confidence: float = CONFIDENCE
) -> Sides:
    """Fit (user_id or item_id, n_ratings, factors) tables on distinct `interactions` with weight 1 + `confidence`."""
    regression = Regression(
        settings.n_factors,
        settings.penalty / confidence,
        False,
        background=1 / confidence,
    )
    observations = interactions.withColumns(
        {"target": F.lit(1 + 1 / confidence), "count": F.lit(1)}
    )
    # Positive initial factors capture popularity in the first iteration.
    initial_factors = F.transform(
        starting_factors(settings), lambda factor: factor + 0.5
    )
    with RatingBlocks(observations, interactions.count()) as blocks:
        factor_tables = blocks.alternate(
            blocks.item_means(0).withColumn("weights", initial_factors),
            regression,
            settings.sweeps,
        )
    return Sides(
        *(table.withColumnRenamed("weights", "factors") for table in factor_tables)
    )
