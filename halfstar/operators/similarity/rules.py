"""Association rule mining: users who like a given set of movies tend to like another one too.

Frequent itemsets are mined level by level, as in Apriori. A user supports a larger itemset if they support two frequent
itemsets that differ only in their last item, so each level is a self-join of the previous one, pre-aggregated before
the shuffle. No task needs all the likes for a single user or movie.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import get_liked_pairs
from halfstar.plans.joins import KeyDistribution, fan_out_join, lookup_join
from halfstar.plans.scratch import IterationMaterializer, materialize, scratch_scope

MIN_USERS = 20
MIN_SHARE = Fraction(1, 500)
MIN_CONFIDENCE = 0.5

# An itemset is stored as its largest item (`item_id`) and a prefix array of the others in ascending order (`head`).
_ITEMSET_KEYS = ["head", "item_id"]
_USER_PREFIX_KEYS = ["user_id", "head"]


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = MIN_USERS,
    min_share: Fraction = MIN_SHARE,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return rules from frequent itemsets of any size as (given_items, item_id, n_users, confidence, lift).

    An itemset is frequent if it is supported by at least `min_users` users and at least `min_share` of the users with
    any likes. `given_items` is the antecedent, in ascending order. `lift` is the confidence divided by the share of
    users with any likes who like the consequent, `item_id`.
    """
    with scratch_scope(ratings.sparkSession) as keep:
        likes = materialize(get_liked_pairs(ratings))
        (n_users_with_likes,) = likes.agg(F.count_distinct("user_id")).first()
        levels = list(
            _iter_frequent_itemsets(
                likes, max(min_users, math.ceil(min_share * n_users_with_likes))
            )
        )
        itemsets = reduce(DataFrame.union, levels).selectExpr(
            "array_append(head, item_id) AS items", "n_users"
        )
        itemsets = materialize(itemsets)
        candidate_rules = itemsets.withColumn("item_id", F.explode("items"))
        candidate_rules = candidate_rules.selectExpr(
            "array_remove(items, item_id) AS given_items", "item_id", "n_users"
        )
        rules = lookup_join(
            candidate_rules,
            itemsets.toDF("given_items", "n_given"),
            "given_items",
            "inner",
        )
        rules = rules.withColumn("confidence", F.expr("n_users / n_given")).filter(
            F.col("confidence") >= min_confidence
        )
        rules = lookup_join(
            rules, levels[0].selectExpr("item_id", "n_users AS n_fans"), "item_id"
        )
        lift = F.col("confidence") / (F.col("n_fans") / n_users_with_likes)
        return keep(
            rules.select(
                "given_items", "item_id", "n_users", "confidence", lift.alias("lift")
            )
        )


def _iter_frequent_itemsets(likes: DataFrame, min_support: int) -> Iterator[DataFrame]:
    """Yield frequent itemsets of size 1, 2 and so on as (head, item_id, n_users). The last DataFrame is empty."""
    user_itemsets = likes.withColumn("head", F.array().cast("array<bigint>"))
    materializer = IterationMaterializer()
    while True:
        support_counts = user_itemsets.groupBy(*_ITEMSET_KEYS).agg(
            F.count("*").alias("n_users")
        )
        frequent = materialize(support_counts.filter(F.col("n_users") >= min_support))
        yield frequent
        if frequent.isEmpty():
            return
        user_itemsets = _extend_itemsets(
            materializer.advance(
                lookup_join(
                    user_itemsets,
                    frequent,
                    KeyDistribution(user_itemsets, _ITEMSET_KEYS, counts=frequent),
                    "left_semi",
                )
            )
        )


def _extend_itemsets(user_itemsets: DataFrame) -> DataFrame:
    """Generate candidate itemsets one item larger by self-joining each user's itemsets on their prefix."""
    prefix_counts = (
        user_itemsets.groupBy(*_USER_PREFIX_KEYS)
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    extendable = lookup_join(user_itemsets, prefix_counts, _USER_PREFIX_KEYS, "inner")
    pairs = fan_out_join(
        extendable.withColumnRenamed("item_id", "previous"),
        extendable,
        _USER_PREFIX_KEYS,
        "item_id",
        F.col("size"),
    )
    return pairs.filter("previous < item_id").selectExpr(
        "user_id", "array_append(head, previous) AS head", "item_id"
    )
