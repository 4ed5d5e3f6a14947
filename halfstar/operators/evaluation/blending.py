"""Least-squares linear blending of the simple predictors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import pair_fold
from halfstar.operators.prediction.predictors import prediction
from halfstar.plans.scratch import materialize

_BLEND_FEATURES = {
    "w_user": "user_mean",
    "w_item": "item_mean",
    "w_baseline": "baseline_cold_zero",
}


def fit_blend(features_df: DataFrame) -> DataFrame:
    """Fit least-squares weights on half of a test set, and compute the blend's MAE on the other half.

    `features_df` is the test set enriched by `BaselineModel.describe`. It is split by the parity of
    user_id + item_id. Returns a single row.
    """
    terms = {"intercept": F.lit(1.0)} | {
        name: prediction(method) for name, method in _BLEND_FEATURES.items()
    }
    blend_df = features_df.withColumns(terms).select(
        *terms, "rating", (pair_fold(2) == 0).alias("fits")
    )
    blend_df = materialize(blend_df)
    weights = _least_squares(blend_df.filter("fits").dropna(), list(terms), "rating")
    error = F.abs(
        F.col("rating") - sum(weight * F.col(name) for name, weight in weights.items())
    )
    return blend_df.agg(
        F.count_if("fits").alias("n_fit"),
        F.count_if(~F.col("fits")).alias("n_test"),
        *[F.lit(weight).alias(name) for name, weight in weights.items()],
        F.avg(F.when(~F.col("fits"), error)).alias("mae"),
    )


def _least_squares(
    df: DataFrame, feature_cols: list[str], target_col: str
) -> dict[str, float]:
    """Aggregate the normal equations into one row in Spark and return the minimum-norm least-squares solution."""
    sums = [
        F.expr(f"nvl(sum({left} * {right}), 0)")
        for left in feature_cols
        for right in [*feature_cols, target_col]
    ]
    system = np.reshape(df.agg(*sums).first(), (len(feature_cols), -1))
    solution = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-12)[0]
    return dict(zip(feature_cols, solution.tolist(), strict=True))
