"""Evaluation of externally generated predictions, given as (model_name, user_id, item_id, prediction) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.validity import PAIR_KEYS, is_valid_prediction
from halfstar.operators.quality.checks import enforce_check
from halfstar.plans.joins import lookup_join

_MISALIGNED_MESSAGE = "Predictions do not line up with the test set"


def compute_absolute_errors(truth: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the absolute error of each finite prediction whose user-item pair is in the ground truth."""
    matched = lookup_join(
        scores.filter(is_valid_prediction()),
        truth.select(*PAIR_KEYS, "rating"),
        PAIR_KEYS,
        "inner",
    )
    return matched.selectExpr(
        "model_name",
        *PAIR_KEYS,
        "rating",
        "prediction",
        "abs(rating - prediction) AS abs_error"
    )


def check_alignment(
    truth: DataFrame, scores: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Check, per model, that the ground truth, the valid predictions and their join have equal row counts."""
    alignment = _compute_alignment_stats(truth, scores).drop("error_sum")
    return enforce_check(alignment, "ok", _MISALIGNED_MESSAGE) if strict else alignment


def mae_per_model(
    truth: DataFrame, scores: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return each model's mean absolute error, or null if it fails `check_alignment`, as the value would mislead."""
    mae = F.when(F.col("ok"), F.try_divide("error_sum", "n_truth"))
    metrics = _compute_alignment_stats(truth, scores).select(
        "model_name", F.col("ok").alias("aligned"), mae.alias("mae")
    )
    return enforce_check(metrics, "aligned", _MISALIGNED_MESSAGE) if strict else metrics


def _compute_alignment_stats(truth: DataFrame, scores: DataFrame) -> DataFrame:
    prediction_counts = scores.groupBy("model_name").agg(
        F.count_if(is_valid_prediction()).alias("n_predicted")
    )
    match_stats = compute_absolute_errors(truth, scores).groupBy("model_name")
    match_stats = match_stats.agg(
        F.count("*").alias("n_joined"),
        F.count_distinct(*PAIR_KEYS).alias("n_pairs"),
        F.sum("abs_error").alias("error_sum"),
    )
    return (
        prediction_counts.join(match_stats, "model_name", "left")
        .fillna(0)
        .withColumn("n_truth", truth.agg(F.count("*")).scalar())
        .selectExpr(
            "model_name",
            "n_truth",
            "n_predicted",
            "n_joined",
            "n_truth - n_pairs AS n_missing",
            "n_truth = n_predicted AND n_truth = n_joined AS ok",
            "error_sum",
        )
    )
