"""Evaluation job: compare the accuracy and runtime of the four predictors."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.validity import PAIR_KEYS
from halfstar.jobs.intake import InputReader
from halfstar.operators.evaluation.accuracy import method_errors
from halfstar.operators.prediction.model import BaselineModel
from halfstar.operators.prediction.predictors import MAIN_METHODS, predict, prediction
from halfstar.operators.quality.checks import raise_on_violations
from halfstar.operators.statistics.measurements import (
    compute_duration_ratio,
    summarize_durations,
)
from halfstar.plans.scratch import materialize, scratch_scope
from halfstar.sources.reports import write_report


def run_evaluation(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    report_path: str | None = None,
    *,
    timings: DataFrame | None = None,
    timed_runs: int = 0,
    quarantine_path: str | None = None,
    expected_train_lines: int | None = None,
    expected_test_lines: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fit on the training files, evaluate on the test files, publish the report and return (method, n_test, mae).

    Runtime statistics come from `timings`, with columns (method_name, duration_us), or else from running each
    predictor `timed_runs` times. Raises `DataCheckError` if an input has an unexpected line count or, with `strict`,
    contains a malformed line or a duplicate test pair.
    """
    reader = InputReader(spark)
    train = reader.ratings(train_path, expected_train_lines)
    test = reader.test_ratings(test_path, expected_test_lines)
    reader.finish(quarantine_path, strict=strict)

    test_features = materialize(BaselineModel.fit(train).describe(test))
    check_prediction_coverage(test, test_features)
    metrics = materialize(method_errors(test_features).drop("rmse"))
    if report_path:
        if timings is None and timed_runs:
            timings = time_predictors(train, test, timed_runs)
        write_report(_build_report(metrics, timings), report_path)
    return metrics


def time_predictors(train: DataFrame, test: DataFrame, n_runs: int) -> DataFrame:
    """Return (method_name, duration_us) for `n_runs` runs per main method. Each run refits and scores all of `test`."""

    def measure_duration_us(method: str) -> float:
        with scratch_scope(train.sparkSession):
            start_time = time.perf_counter()
            predict(train, test, method).write.format("noop").mode("append").save()
            return (time.perf_counter() - start_time) * 1e6

    durations = [
        (method, measure_duration_us(method))
        for _ in range(n_runs)
        for method in MAIN_METHODS
    ]
    return train.sparkSession.createDataFrame(
        durations, "method_name string, duration_us double"
    )


def check_prediction_coverage(test: DataFrame, test_features: DataFrame) -> None:
    """Raise unless every method predicts every test pair exactly once. Only an empty model may predict null."""
    is_untrained = F.col("global_mean").isNull()
    coverage_flags = [
        (prediction(name).isNotNull() | is_untrained).alias(name)
        for name in MAIN_METHODS
    ]
    expected_pairs = test.select(*PAIR_KEYS, F.lit(True).alias("asked"))
    combined = test_features.select(*PAIR_KEYS, *coverage_flags).unionByName(
        expected_pairs, allowMissingColumns=True
    )
    count_cols = ["asked", *MAIN_METHODS]
    counts = combined.groupBy(*PAIR_KEYS).agg(
        *[F.count_if(name).alias(name) for name in count_cols]
    )
    violations = counts.filter(
        (F.least(*count_cols) != 1) | (F.greatest(*count_cols) != 1)
    )
    raise_on_violations(violations, "Test pairs were not predicted exactly once")


def _build_report(metrics: DataFrame, timings: DataFrame | None) -> DataFrame:
    mae = F.expr("map_from_entries(sort_array(collect_list((method, mae))))")
    report = metrics.agg(F.max("n_test").alias("n_test"), mae.alias("mae"))
    if timings is None:
        return report
    durations = summarize_durations(
        timings.filter(F.col("method_name").isin(*MAIN_METHODS)), ["method_name"]
    )
    stats_entry = F.struct(
        "method_name", F.struct("n_timings", "min_us", "max_us", "avg_us", "stddev_us")
    )
    return report.withColumns(
        {
            "durations": durations.agg(
                F.map_from_entries(F.sort_array(F.collect_list(stats_entry)))
            ).scalar(),
            "baseline_to_global_ratio": compute_duration_ratio(timings, [])
            .select("ratio")
            .scalar(),
        }
    )
