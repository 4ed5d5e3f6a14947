"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.quality.accounts import find_linked_users
from halfstar.operators.quality.audits import count_cold_starts, count_quality_issues
from halfstar.operators.quality.bursts import find_bursts
from halfstar.operators.quality.checks import check_line_counts, check_sheet_entries
from halfstar.operators.quality.manipulation import (
    compute_repeat_vote_impact,
    flag_suspect_raters,
)
from halfstar.sources.datasets import load, load_test, load_train


def check_file_line_counts(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Flag ratings files that are truncated, too long, missing or not in the manifest. With `strict`, raise on any."""
    lines = load(spark, data_dir, "rating_lines")
    manifest = load(spark, data_dir, "file_manifest")
    return check_line_counts(lines, manifest, strict=strict)


def check_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each new user's rating sheet is valid input for recommendations."""
    entries = load(spark, data_dir, "sheet_entries")
    history = load(spark, data_dir, "ratings")
    return check_sheet_entries(entries, history, load(spark, data_dir, "movies"))


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored ratings with nulls, out-of-range values, unknown movies or duplicates."""
    return count_quality_issues(
        load(spark, data_dir, "ratings"), load(spark, data_dir, "movies")
    )


def audit_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows that are cold starts and those whose user-item pair also occurs in the training set."""
    return count_cold_starts(load_train(spark, data_dir), load_test(spark, data_dir))


def repeat_vote_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much repeat votes bias each movie's mean rating and inflate its rating count."""
    return compute_repeat_vote_impact(load_train(spark, data_dir))


def suspect_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all users for ballot stuffing: repeated, extreme votes that disagree with other raters."""
    return flag_suspect_raters(load_train(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that rated nearly the same movies and may give one user extra weight in the models."""
    return find_linked_users(load_train(spark, data_dir))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts in each movie's daily rating volume and compare their mean rating with its non-burst mean."""
    return find_bursts(load_train(spark, data_dir))
