"""Evaluation on multiple train/test splits. All models are fitted together, in as many passes as a single fit."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.scoring import pair_fold, to_deviation
from halfstar.functions.times import month_start
from halfstar.operators.evaluation.accuracy import method_errors
from halfstar.operators.statistics.means import totals
from halfstar.plans.joins import KeyDistribution, lookup_join
from halfstar.plans.scratch import materialize, materialize_if_large


def cross_validate(ratings: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return (fold, method, n_test, mae), evaluating each fold with a model trained only on the other folds.

    Every model table holds an array with one value per fold, computed without that fold's rows.
    """

    def out_of_fold_means(value_fn: Callable[[int], Column]) -> Column:
        return F.array(
            *[
                F.avg(F.when(F.col("fold") != fold, value_fn(fold)))
                for fold in range(n_folds)
            ]
        )

    folds_df = ratings.select(
        "user_id", "item_id", "rating", pair_fold(n_folds).alias("fold")
    )
    mean_ratings = out_of_fold_means(lambda _: F.col("rating"))
    mean_deviations = out_of_fold_means(
        lambda fold: to_deviation(F.col("rating"), F.col("user_mean")[fold])
    )

    user_stats_df = folds_df.groupBy("user_id").agg(mean_ratings.alias("user_mean"))
    joined_df = lookup_join(folds_df, materialize_if_large(user_stats_df), "user_id")
    item_stats_df = joined_df.groupBy("item_id").agg(
        mean_ratings.alias("item_mean"), mean_deviations.alias("item_deviation")
    )
    # A row is evaluated only in its own fold, so drop the other folds' user means before the item join.
    test_df = joined_df.select(
        "item_id", "rating", "fold", F.get("user_mean", "fold").alias("user_mean")
    )
    features_df = lookup_join(
        test_df,
        materialize_if_large(item_stats_df),
        KeyDistribution(folds_df, "item_id"),
    )
    features_df = features_df.withColumn(
        "global_mean", folds_df.agg(mean_ratings).scalar()
    )
    fold_features = {
        name: F.get(name, "fold")
        for name in ("global_mean", "item_mean", "item_deviation")
    }
    return method_errors(features_df.withColumns(fold_features), ["fold"]).drop("rmse")


def backtest_by_month(ratings: DataFrame) -> DataFrame:
    """Return (month_start, method, n_train, n_test, mae), testing each month with a model trained on all prior months.

    The models are running sums over monthly totals, so a window never holds more than one row per month. A rating's
    deviation changes only in months when its user rates again, so only those deltas are summed.
    """
    dated_df = ratings.filter("rated_at IS NOT NULL")
    dated_df = dated_df.select(
        "user_id", "item_id", "rating", month_start("rated_at").alias("month_start")
    )
    user_stats_df = materialize(
        _with_prior_totals(
            totals(dated_df, "user_id", "month_start"),
            ["user_id"],
            "n_ratings",
            "rating_sum",
        ).selectExpr(
            "user_id",
            "month_start",
            "earlier_rating_sum / earlier_n_ratings AS user_mean",
            "(nvl(earlier_rating_sum, 0) + rating_sum) / (nvl(earlier_n_ratings, 0) + n_ratings) AS mean_after",
        )
    )
    global_stats_df = _with_prior_totals(
        totals(dated_df, "month_start"), [], "n_ratings", "rating_sum"
    ).selectExpr(
        "month_start",
        "earlier_n_ratings AS n_train",
        "earlier_rating_sum / earlier_n_ratings AS global_mean",
    )
    item_stats_df = materialize(_monthly_item_stats(dated_df, user_stats_df))
    features_df = lookup_join(dated_df, user_stats_df, ["user_id", "month_start"])
    features_df = lookup_join(
        features_df,
        item_stats_df,
        KeyDistribution(dated_df, ["item_id", "month_start"]),
    )
    features_df = lookup_join(
        features_df,
        materialize(global_stats_df.filter("n_train > 0")),
        KeyDistribution(dated_df, "month_start"),
        "inner",
    )
    errors_df = method_errors(features_df, ["month_start", "n_train"])
    return errors_df.select("month_start", "method", "n_train", "n_test", "mae")


def _monthly_item_stats(dated_df: DataFrame, user_stats_df: DataFrame) -> DataFrame:
    """Return each item's mean and deviation as of the start of every month in which it has ratings."""
    rating = F.col("rating")
    is_new = F.expr("rated_in = month_start")
    active_months_df = lookup_join(
        dated_df.withColumnRenamed("month_start", "rated_in"),
        user_stats_df,
        "user_id",
        "inner",
    )
    prior_deviation = F.when(is_new, 0.0).otherwise(
        to_deviation(rating, F.col("user_mean"))
    )
    deltas_df = (
        active_months_df.filter("month_start >= rated_in")
        .groupBy("item_id", "month_start")
        .agg(
            F.count_if(is_new).alias("n_ratings"),
            F.sum(F.when(is_new, rating)).alias("rating_sum"),
            F.sum(to_deviation(rating, F.col("mean_after")) - prior_deviation).alias(
                "deviation_sum"
            ),
        )
    )
    prior_totals_df = _with_prior_totals(
        deltas_df, ["item_id"], "n_ratings", "rating_sum", "deviation_sum"
    ).filter("n_ratings > 0")
    return prior_totals_df.selectExpr(
        "item_id",
        "month_start",
        "earlier_rating_sum / earlier_n_ratings AS item_mean",
        "earlier_deviation_sum / earlier_n_ratings AS item_deviation",
    )


def _with_prior_totals(
    monthly_df: DataFrame, partition_cols: list[str], *value_cols: str
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return monthly_df.withColumns(
        {f"earlier_{name}": F.sum(name).over(window) for name in value_cols}
    )
