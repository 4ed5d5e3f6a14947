"""Evaluation queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.evaluation import (
    accuracy,
    blending,
    bootstrap,
    splits,
    submissions,
)
from halfstar.operators.prediction.model import BaselineModel
from halfstar.operators.prediction.predictors import ALL_METHODS
from halfstar.sources.datasets import load, load_test, load_train


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute error of each prediction submitted by an external model for a test pair."""
    return submissions.compute_absolute_errors(
        load_test(spark, data_dir), load(spark, data_dir, "outside_scores")
    )


def check_prediction_alignment(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Check that each external model covers the test set with no extra rows. With `strict`, fail on a mismatch."""
    scores = load(spark, data_dir, "outside_scores")
    return submissions.check_alignment(
        load_test(spark, data_dir), scores, strict=strict
    )


def model_mae(spark: SparkSession, data_dir: str, *, strict: bool = False) -> DataFrame:
    """Return the mean absolute error of each aligned external model. With `strict`, fail if any is misaligned."""
    scores = load(spark, data_dir, "outside_scores")
    return submissions.mae_per_model(load_test(spark, data_dir), scores, strict=strict)


def compare_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hold-out error metrics for all six simple predictors."""
    return accuracy.method_errors(
        _load_test_features(spark, data_dir), methods=ALL_METHODS
    )


def mae_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each predictor's MAE by the number of training ratings for the user and the movie."""
    return accuracy.errors_by_support(_load_test_features(spark, data_dir))


def cross_validate_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the four main predictors on the training set."""
    return splits.cross_validate(load_train(spark, data_dir))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the four main predictors, refitting at the start of each month."""
    return splits.backtest_by_month(load_train(spark, data_dir))


def baseline_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where on the rating scale the baseline over- or underpredicts, and how often it is out of range."""
    return accuracy.calibration(_load_test_features(spark, data_dir))


def baseline_shrinkage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the baseline improves from shrinking the means of users and movies with few ratings."""
    return accuracy.sweep_shrinkage(_load_test_features(spark, data_dir))


def paired_predictor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for how many users the baseline outperforms each simpler predictor, and by how much."""
    return accuracy.paired_differences(_load_test_features(spark, data_dir))


def bootstrap_mae_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% confidence interval for each main predictor's hold-out MAE."""
    return bootstrap.mae_intervals(_load_test_features(spark, data_dir))


def blend_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares blend of user mean, movie mean and baseline, and report its MAE on held-out pairs."""
    return blending.fit_blend(_load_test_features(spark, data_dir))


def _load_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the test set and add features from a baseline model fitted on the training set."""
    return BaselineModel.fit(load_train(spark, data_dir)).describe(
        load_test(spark, data_dir)
    )
