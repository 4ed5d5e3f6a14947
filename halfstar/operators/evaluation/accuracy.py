"""Error metrics for the simple predictors. `features_df` is always a test set enriched by `BaselineModel.describe`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.reshape import add_placeholder_rows
from halfstar.functions.scoring import round_score, to_rating
from halfstar.operators.prediction.predictors import MAIN_METHODS, prediction

HIGH_SUPPORT_THRESHOLD = 20
SHRINKAGES = (0.0, 1.0, 2.0, 5.0, 10.0, 25.0)


def with_errors(
    features_df: DataFrame, methods: Sequence[str] = MAIN_METHODS
) -> DataFrame:
    """Add each method's absolute error as a `<method>_error` column."""
    return features_df.withColumns(
        {f"{name}_error": F.abs(F.col("rating") - prediction(name)) for name in methods}
    )


def method_errors(
    features_df: DataFrame,
    group_cols: Sequence[str] = (),
    methods: Sequence[str] = MAIN_METHODS,
) -> DataFrame:
    """Return (method, n_test, mae, rmse) for each group of test rows, evaluating all methods in a single pass."""
    metrics = [
        F.expr(
            f"struct('{name}' AS method, avg({name}_error) AS mae, sqrt(avg(pow({name}_error, 2))) AS rmse)"
        )
        for name in methods
    ]
    grouped = with_errors(features_df, methods).groupBy(*group_cols)
    wide_df = grouped.agg(
        F.count("*").alias("n_test"), F.array(*metrics).alias("figures")
    )
    return wide_df.select(*group_cols, "n_test", F.inline("figures")).select(
        *group_cols, "method", "n_test", "mae", "rmse"
    )


def errors_by_support(
    features_df: DataFrame, threshold: int = HIGH_SUPPORT_THRESHOLD
) -> DataFrame:
    """Return each method's MAE by user and item training rating count: none, few or many (at least `threshold`)."""

    def support_band(n_ratings: Column) -> Column:
        return (
            F.when(n_ratings.isNull(), "none")
            .when(n_ratings < threshold, "few")
            .otherwise("many")
        )

    bands = {
        f"{entity}_band": support_band(F.col(f"{entity}_ratings"))
        for entity in ("user", "item")
    }
    return method_errors(features_df.withColumns(bands), list(bands)).select(
        "method", *bands, "n_test", "mae"
    )


def calibration(features_df: DataFrame, method: str = "baseline") -> DataFrame:
    """Compare predicted and actual ratings in half-star bins. For example, bin 7 covers predictions in [3.5, 4)."""
    predictions_df = features_df.withColumn("prediction", prediction(method))
    return predictions_df.groupBy(
        F.floor(round_score(2 * F.col("prediction"))).cast("int").alias("bin")
    ).agg(
        F.count("*").alias("n_test"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("rating").alias("mean_rating"),
        F.expr("avg(abs(rating - prediction))").alias("mae"),
    )


def paired_differences(features_df: DataFrame, champion: str = "baseline") -> DataFrame:
    """Compare the per-user MAE of `champion` with each other main method. A negative difference favours `champion`."""
    challengers = [name for name in MAIN_METHODS if name != champion]
    per_user = with_errors(features_df, [champion, *challengers]).groupBy("user_id")
    per_user = per_user.agg(
        *[
            round_score(F.expr(f"avg({champion}_error) - avg({name}_error)")).alias(
                name
            )
            for name in challengers
        ]
    )
    differences_df = per_user.unpivot("user_id", challengers, "rival", "difference")
    differences_df = add_placeholder_rows(
        differences_df, F.explode(F.lit(challengers)).alias("rival")
    )
    return differences_df.groupBy("rival").agg(
        F.count("user_id").alias("n_users"),
        F.expr("count_if(difference < 0)").alias("n_better"),
        F.expr("count_if(difference > 0)").alias("n_worse"),
        F.avg("difference").alias("mean_difference"),
        F.expr("stddev_samp(difference) / sqrt(count(user_id))").alias("std_error"),
    )


def sweep_shrinkage(
    features_df: DataFrame, shrinkages: Sequence[float] = SHRINKAGES
) -> DataFrame:
    """Return (shrinkage, n_test, mae, rmse) for a baseline that regularizes estimates based on few ratings.

    User means are shrunk towards the global mean, and item deviations towards 0, as if each had `shrinkage` additional
    neutral ratings. Zero shrinkage is equivalent to the 'baseline_cold_zero' method.
    """

    def shrink(value: Column, count_col: str) -> Column:
        return F.zeroifnull(
            value * F.col(count_col) / (F.col(count_col) + F.col("shrinkage"))
        )

    shrinkage_col = F.explode(
        F.lit([float(shrinkage) for shrinkage in shrinkages])
    ).alias("shrinkage")
    shrunk_mean = F.col("global_mean") + shrink(
        F.col("user_mean") - F.col("global_mean"), "user_ratings"
    )
    error = F.col("rating") - to_rating(
        shrink(F.col("item_deviation"), "item_ratings"), shrunk_mean
    )
    errors_df = features_df.select("*", shrinkage_col).select(
        "shrinkage", "rating", error.alias("error")
    )
    grouped = add_placeholder_rows(errors_df, shrinkage_col).groupBy("shrinkage")
    return grouped.agg(
        F.count("rating").alias("n_test"),
        F.expr("avg(abs(error))").alias("mae"),
        F.expr("sqrt(avg(error * error))").alias("rmse"),
    )
