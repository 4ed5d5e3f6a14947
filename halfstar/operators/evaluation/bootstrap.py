"""Confidence intervals from a user-level Poisson bootstrap of the test set."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.reshape import explode_variants, add_placeholder_rows
from halfstar.operators.evaluation.accuracy import with_errors
from halfstar.operators.prediction.predictors import MAIN_METHODS

# A Poisson variable with mean 1 exceeds this less than once in 2^32 draws.
_MAX_POISSON_COUNT = 12


def mae_intervals(
    features_df: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Return (method, mae, mae_low, mae_high) for a test set enriched by `BaselineModel.describe`.

    Users are resampled rather than rows, because a user's errors are correlated. Each user's weight in a resample is
    derived from a hash, so sampling needs no copy or shuffle and is deterministic across reruns and retries.
    """
    per_user = with_errors(features_df).groupBy("user_id")
    per_user = per_user.agg(
        F.count("*").alias("n_rows"),
        *[F.sum(f"{name}_error").alias(name) for name in MAIN_METHODS],
    )
    per_user = add_placeholder_rows(per_user, F.lit(0).alias("n_rows"))
    # Resample 0 includes every user once, so it gives the exact MAE.
    is_original = F.col("resample") == 0
    draws = F.when(is_original, 1).otherwise(
        _hash_to_poisson(F.xxhash64(F.lit(seed), "user_id", "resample"))
    )
    resamples_df = (
        per_user.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples)))
        )
        .withColumn("draws", draws)
        .groupBy("resample")
        .agg(
            *[
                F.expr(f"try_divide(sum(draws * `{name}`), sum(draws * n_rows))").alias(
                    name
                )
                for name in MAIN_METHODS
            ]
        )
        .select(
            "resample",
            explode_variants(
                "method", {name: {"mae": F.col(name)} for name in MAIN_METHODS}
            ),
        )
    )
    resampled_mae = F.when(~is_original, F.col("mae"))
    tail_probability = (1 - confidence) / 2
    return resamples_df.groupBy("method").agg(
        F.max(F.when(is_original, F.col("mae"))).alias("mae"),
        F.percentile(resampled_mae, tail_probability).alias("mae_low"),
        F.percentile(resampled_mae, 1 - tail_probability).alias("mae_high"),
    )


def _hash_to_poisson(hash_col: Column) -> Column:
    """Convert a 64-bit hash to a Poisson count with mean 1 by counting the CDF thresholds it exceeds."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    return sum(
        (hash_col > int((probability - 0.5) * 2**64)).cast("int") for probability in cdf
    )
