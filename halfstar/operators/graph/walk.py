"""Random walk with restart on the graph of liked user-item pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import LIKE_THRESHOLD
from halfstar.functions.validity import PAIR_KEYS
from halfstar.plans.joins import KeyDistribution, RepeatedLookup, lookup_join
from halfstar.plans.scratch import (
    IterationMaterializer,
    materialize,
    materialize_if_large,
    scratch_scope,
)


def random_walk_with_restart(
    ratings: DataFrame,
    seed_ratings: DataFrame,
    steps: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Return (item_id, is_favourite, mass) for every item reachable from the liked items in `seed_ratings`.

    Each step distributes an item's probability mass evenly to the users who liked it and on to the items they liked,
    then returns the fraction `restart_prob` to the seed items. The masses sum to 1.
    """
    edges = _build_edges(ratings)
    masses = seed_masses = _initial_masses(seed_ratings, edges)
    restart_masses = seed_masses.withColumn("mass", restart_prob * F.col("mass"))
    propagated_mass = ((1 - restart_prob) * F.col("mass") / F.col("n_likes")).alias(
        "mass"
    )
    agg_exprs = [
        F.max("is_favourite").alias("is_favourite"),
        F.sum("mass").alias("mass"),
    ]

    materializer = IterationMaterializer()
    with RepeatedLookup(edges, "item_id") as edges_by_item, RepeatedLookup(
        edges, "user_id"
    ) as edges_by_user:
        for _ in range(steps):
            with scratch_scope(ratings.sparkSession):
                user_masses = (
                    edges_by_item.join(masses)
                    .groupBy("user_id")
                    .agg(F.expr("sum(mass / n_fans)").alias("mass"))
                )
                contributions = edges_by_user.join(materialize_if_large(user_masses))
                contributions = contributions.select(
                    "item_id", F.lit(False).alias("is_favourite"), propagated_mass
                )
                masses = materializer.advance(
                    contributions.unionByName(restart_masses)
                    .groupBy("item_id")
                    .agg(*agg_exprs)
                )
    return masses.filter("mass > 0")


def _build_edges(ratings: DataFrame) -> DataFrame:
    """Return the distinct liked pairs with the item degree (`n_fans`) and user degree (`n_likes`)."""
    pairs = materialize(
        ratings.filter(F.col("rating") >= LIKE_THRESHOLD).select(*PAIR_KEYS).distinct()
    )
    item_degrees = materialize_if_large(
        pairs.groupBy("item_id").agg(F.count("*").alias("n_fans"))
    )
    user_degrees = materialize_if_large(
        pairs.groupBy("user_id").agg(F.count("*").alias("n_likes"))
    )
    return materialize(
        lookup_join(
            lookup_join(pairs, item_degrees, "item_id"),
            user_degrees,
            KeyDistribution(pairs, "user_id"),
        )
    )


def _initial_masses(seed_ratings: DataFrame, edges: DataFrame) -> DataFrame:
    liked_items = (
        seed_ratings.filter(F.col("rating") >= LIKE_THRESHOLD)
        .select("item_id")
        .distinct()
    )
    seed_items = materialize(
        liked_items.join(edges.select("item_id").distinct(), "item_id", "left_semi")
    )
    return seed_items.withColumns(
        {"is_favourite": F.lit(True), "mass": F.lit(1 / max(seed_items.count(), 1))}
    )
