"""User-based collaborative filtering for a single user, using exact nearest neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import (
    DEFAULT_TOP_K,
    ranking_order,
    round_score,
    to_rating,
)
from halfstar.operators.similarity.tastes import taste_length, taste_matrix
from halfstar.plans.joins import lookup_join
from halfstar.plans.ranking import top_k
from halfstar.plans.scratch import materialize

N_NEIGHBOURS = 50


def recommend_from_neighbours(
    ratings: DataFrame,
    target_ratings: DataFrame,
    n_neighbours: int = N_NEIGHBOURS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend the top `k` items to the new user in `target_ratings`, based on their nearest neighbours in `ratings`.

    A neighbour who has not rated an item counts as neutral, so an item needs broad support to rank highly.
    """
    tastes = taste_matrix(ratings)
    target_tastes = taste_matrix(target_ratings)
    neighbours = materialize(_find_nearest_users(tastes, target_tastes, n_neighbours))
    scored_items = (
        lookup_join(tastes, neighbours, "user_id", "inner")
        .groupBy("item_id")
        .agg(
            F.count("*").cast("int").alias("n_neighbours"),
            F.expr("sum(similarity * taste)").alias("votes"),
        )
        .join(target_tastes, "item_id", "left_anti")
        .withColumn(
            "taste", F.col("votes") / neighbours.agg(F.sum("similarity")).scalar()
        )
        .withColumn("own_mean", target_tastes.agg(F.max("user_mean")).scalar())
        .withColumn("score", to_rating(F.col("taste"), F.col("own_mean")))
    )
    return top_k(scored_items, k, [], ranking_order()).select(
        "rank", "item_id", "n_neighbours", "score"
    )


def _find_nearest_users(
    tastes: DataFrame, target_tastes: DataFrame, n_neighbours: int
) -> DataFrame:
    """Return (user_id, similarity) for up to `n_neighbours` nearest users with positive cosine similarity.

    Ties are broken by ascending user id.
    """
    joined = lookup_join(
        tastes, target_tastes.selectExpr("item_id", "taste AS own_taste"), "item_id"
    )
    dot_products = joined.groupBy("user_id").agg(
        taste_length(), F.expr("sum(taste * own_taste)").alias("dot")
    )
    cosine = F.try_divide(
        "dot", F.col("length") * target_tastes.agg(taste_length()).scalar()
    )
    similarities = dot_products.select(
        "user_id", round_score(cosine).alias("similarity")
    ).filter("similarity > 0")
    return similarities.orderBy(F.desc("similarity"), "user_id").limit(n_neighbours)
