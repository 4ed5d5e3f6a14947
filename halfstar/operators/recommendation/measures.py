"""Ranking quality and item exposure metrics for recommendation lists."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.reshape import add_placeholder_rows
from halfstar.functions.scoring import DEFAULT_TOP_K, ranking_order
from halfstar.functions.validity import PAIR_KEYS
from halfstar.operators.prediction.predictors import popular_score
from halfstar.operators.recommendation.lists import BOTH_LISTS
from halfstar.plans.ranking import top_k
from halfstar.plans.scratch import materialize

EXPONENTS = (0.0, 1 / 32, 1 / 16, 1 / 8, 1 / 4)


def compute_ranking_metrics(
    recommendations: DataFrame,
    relevant: DataFrame,
    list_names: Sequence[str] = BOTH_LISTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute precision, recall and NDCG at `k` for each list, averaged over the users in `relevant`.

    `relevant` must contain distinct user-item pairs.
    """
    list_name_col = F.explode(F.lit(list(list_names))).alias("list_name")
    relevant_counts = (
        relevant.groupBy("user_id")
        .agg(F.count("*").alias("n_liked"))
        .select("*", list_name_col)
    )
    hits = recommendations.join(relevant, PAIR_KEYS, "left_semi").groupBy(
        "list_name", "user_id"
    )
    hits = hits.agg(
        F.count("*").alias("n_hits"), F.expr("sum(1 / log2(rank + 1))").alias("gain")
    )
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = F.get(ideal_dcgs, F.expr(f"int(least(n_liked, {k})) - 1"))
    users = relevant_counts.join(hits, ["list_name", "user_id"], "left").fillna(0)
    return (
        add_placeholder_rows(users, list_name_col)
        .groupBy("list_name")
        .agg(
            F.count("user_id").alias("n_users"),
            F.zeroifnull(F.sum("n_hits")).alias("n_hits"),
            F.avg(F.col("n_hits") / k).alias(f"precision_at_{k}"),
            F.avg(F.col("n_hits") / F.col("n_liked")).alias(f"recall_at_{k}"),
            F.avg(F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )


def compute_item_exposure(
    recommendations: DataFrame, item_counts: DataFrame
) -> DataFrame:
    """Compute how often and at what mean rank each list recommends each item, adding `n_ratings` from `item_counts`."""
    exposure = materialize(
        recommendations.groupBy("list_name", "item_id").agg(
            F.count("*").alias("n_users"),
            F.expr("count_if(rank = 1)").alias("n_first"),
            F.avg("rank").alias("mean_rank"),
        )
    )
    slots_per_list = exposure.groupBy("list_name").agg(
        F.sum("n_users").alias("n_slots")
    )
    return (
        exposure.join(F.broadcast(slots_per_list), "list_name")
        .join(item_counts.select("item_id", "n_ratings"), "item_id", "left")
        .selectExpr(
            *exposure.columns,
            "n_users / n_slots AS slot_share",
            "nvl(n_ratings, 0) AS n_ratings",
        )
    )


def sweep_exponents(
    test_features: DataFrame, exponents: Sequence[float] = EXPONENTS
) -> DataFrame:
    """Compute the MAE and the mean rating and popularity of users' top-ranked test items for each damping exponent.

    `test_features` is the test set as returned by `BaselineModel.describe`.
    """
    exponent_col = F.explode(F.lit([float(exponent) for exponent in exponents])).alias(
        "exponent"
    )
    scored = (
        materialize(test_features.filter("item_deviation IS NOT NULL"))
        .select("*", exponent_col)
        .select(
            "exponent",
            *PAIR_KEYS,
            "rating",
            "item_ratings",
            popular_score(F.col("exponent")).alias("score"),
        )
    )
    top_items = top_k(scored, 1, ["user_id", "exponent"], ranking_order())
    top_items = top_items.selectExpr(
        "exponent", "rating AS pick_rating", "item_ratings AS pick_popularity"
    )
    errors = scored.selectExpr("exponent", "abs(rating - score) AS abs_error")
    return (
        add_placeholder_rows(
            errors.unionByName(top_items, allowMissingColumns=True), exponent_col
        )
        .groupBy("exponent")
        .agg(
            F.count("abs_error").alias("n_test"),
            F.avg("abs_error").alias("mae"),
            F.avg("pick_rating").alias("pick_rating"),
            F.avg("pick_popularity").alias("pick_popularity"),
        )
    )
