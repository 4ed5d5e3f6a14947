"""The baseline model: a global mean, a mean per user, and a mean normalized deviation per item."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import to_deviation
from halfstar.operators.statistics.means import totals
from halfstar.plans.joins import KeyDistribution, lookup_join
from halfstar.plans.scratch import materialize, materialize_if_large


def with_deviations(ratings: DataFrame, user_stats: DataFrame) -> DataFrame:
    """Add each rating's `user_mean` from `user_stats` and its normalized `deviation` from that mean."""
    key_distribution = KeyDistribution(
        ratings, "user_id", counts=user_stats.select("user_id", "n_ratings")
    )
    joined = lookup_join(
        ratings,
        user_stats.select("user_id", F.col("mean_rating").alias("user_mean")),
        key_distribution,
    )
    return joined.withColumn(
        "deviation", to_deviation(F.col("rating"), F.col("user_mean"))
    )


def fit_item_stats(ratings: DataFrame, user_stats: DataFrame) -> DataFrame:
    """Compute each item's rating count, sum, mean and mean normalized `deviation`."""
    return (
        with_deviations(ratings, user_stats)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
            F.avg("rating").alias("mean_rating"),
            F.avg("deviation").alias("deviation"),
        )
    )


def fit_global_stats(item_stats: DataFrame) -> DataFrame:
    """Return one row with the global rating count and mean, and `most_ratings`, the highest count of any item."""
    return item_stats.agg(
        F.zeroifnull(F.sum("n_ratings")).alias("n_ratings"),
        F.try_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias("mean_rating"),
        F.max("n_ratings").alias("most_ratings"),
    )


@dataclass(frozen=True)
class BaselineModel:
    """Global, user and item statistics used by the simple predictors, with methods to join them to user-item pairs."""

    overall: DataFrame
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame) -> Self:
        """Fit a model for use in a single query. Its tables are materialized only if the input is large."""
        user_stats = materialize_if_large(totals(ratings, "user_id"))
        item_stats = materialize_if_large(fit_item_stats(ratings, user_stats))
        return cls(fit_global_stats(item_stats), user_stats, item_stats)

    @classmethod
    def fit_now(cls, ratings: DataFrame) -> Self:
        """Fit and eagerly materialize a model for reuse across several steps."""
        user_stats = materialize(totals(ratings, "user_id"))
        item_stats = materialize(fit_item_stats(ratings, user_stats))
        return cls(fit_global_stats(item_stats), user_stats, item_stats)

    def as_one_table(self) -> DataFrame:
        """Return the 'global', 'user' and 'item' rows as (component, entity_id, n_ratings, mean_rating, deviation)."""
        stat_columns = ["n_ratings", "mean_rating"]
        global_stats = self.overall.selectExpr(
            "'global' AS component", "0L AS entity_id", *stat_columns
        )
        user_stats = self.users.selectExpr(
            "'user' AS component", "user_id AS entity_id", *stat_columns
        )
        item_stats = self.items.selectExpr(
            "'item' AS component", "item_id AS entity_id", *stat_columns, "deviation"
        )
        return global_stats.unionByName(user_stats).unionByName(
            item_stats, allowMissingColumns=True
        )

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Add user, item and global statistics to each pair. Rows with unseen or null ids are preserved."""
        return self.describe_items(
            with_totals(pairs, self.users, "user"), KeyDistribution(pairs, "item_id")
        )

    def describe_items(
        self, df: DataFrame, key_distribution: KeyDistribution | None = None
    ) -> DataFrame:
        """Add item_ratings, item_mean and item_deviation (null for unseen items), plus global_mean and most_ratings."""
        item_stats = self.items.selectExpr(
            "item_id",
            "n_ratings AS item_ratings",
            "mean_rating AS item_mean",
            "deviation AS item_deviation",
        )
        global_columns = {"global_mean": "mean_rating", "most_ratings": "most_ratings"}
        joined = lookup_join(df, item_stats, key_distribution or "item_id")
        return joined.withColumns(
            {
                name: self.overall.select(column).scalar()
                for name, column in global_columns.items()
            }
        )


def with_totals(df: DataFrame, entity_stats: DataFrame, entity: str) -> DataFrame:
    """Add user_ratings and user_mean, or item_ratings and item_mean, from `entity_stats`. Unseen ids get nulls."""
    join_key = f"{entity}_id"
    return lookup_join(
        df,
        entity_stats.selectExpr(
            join_key, f"n_ratings AS {entity}_ratings", f"mean_rating AS {entity}_mean"
        ),
        join_key,
    )
