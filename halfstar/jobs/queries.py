"""Run the Parquet table jobs on a data directory. Without an `output_dir`, output lasts only for the session."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs.movies import run_catalog_merge, run_starter_sheet
from halfstar.jobs.release import run_release
from halfstar.plans.scratch import scratch_path
from halfstar.sources.datasets import table_paths


def recommendation_release_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed, refit, publish each user's top five recommendations, and report how the lists changed."""
    input_paths = table_paths(data_dir, "ratings", "rating_changes", "movies")
    return run_release(
        spark, *input_paths, output_dir or scratch_path(spark, "release")
    )


def catalog_merge_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the ratings of movies that the catalog lists under multiple ids, and write the merged tables."""
    input_paths = table_paths(data_dir, "movies", "ratings")
    return run_catalog_merge(
        spark, *input_paths, output_dir or scratch_path(spark, "merged")
    )


def starter_sheet_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the blank rating sheet for new users, starting with twenty movies chosen to maximize user coverage."""
    input_paths = table_paths(data_dir, "ratings", "movies")
    return run_starter_sheet(
        spark, *input_paths, output_dir or scratch_path(spark, "sheet")
    )
