"""Rating statistics job: compute overall rating statistics and the variation across users and movies."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs.intake import InputReader
from halfstar.operators.statistics.means import TOLERANCE, profile, build_profile_record
from halfstar.plans.scratch import materialize
from halfstar.sources.reports import write_report
from halfstar.streaming.feeds import read_line_stream
from halfstar.streaming.statistics import RatingStatistics


def run_statistics(
    spark: SparkSession,
    ratings_path: str,
    report_path: str | None = None,
    *,
    quarantine_path: str | None = None,
    expected_lines: int | None = None,
    strict: bool = False,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Profile the ratings at `ratings_path`, optionally write a report, and return the 'user' and 'item' rows.

    Raises `DataCheckError` if the line count differs from `expected_lines` or, with `strict`, a line is malformed.
    """
    reader = InputReader(spark)
    ratings = reader.ratings(ratings_path, expected_lines)
    reader.finish(quarantine_path, strict=strict)
    profile_df = materialize(profile(ratings, tolerance))
    if report_path:
        write_report(build_profile_record(profile_df), report_path)
    return profile_df.drop("n_ratings", "n_ids")


def follow_statistics(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update the report in `output_dir` from new files in `inbox`, either once or every `interval`."""
    return (
        RatingStatistics(spark, output_dir, interval)
        .start(read_line_stream(spark, inbox))
        .wait()
        .result()
    )
