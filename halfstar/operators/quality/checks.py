"""Validation checks that accept or reject incoming data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.functions.validity import PAIR_KEYS, is_valid_rating
from halfstar.plans.joins import KeyDistribution, lookup_join
from halfstar.plans.scratch import materialize

MIN_SHEET_RATINGS = 20
_MAX_ERROR_EXAMPLES = 3


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise `DataCheckError` with a few example rows if `violations` is not empty."""
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataCheckError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def enforce_check(results: DataFrame, flag_column: str, message: str) -> DataFrame:
    """Materialize and return `results`, raising `DataCheckError` if `flag_column` is false on any row."""
    results = materialize(results)
    raise_on_violations(results.filter(~F.col(flag_column)), message)
    return results


def check_row_count(
    df: DataFrame, expected: int, *, strict: bool = False, name: str = "The input"
) -> DataFrame:
    """Return one row (actual, expected, ok) indicating whether `df` has the expected row count."""
    counts = df.agg(F.count("*").alias("actual")).withColumn(
        "expected", F.lit(expected).cast("long")
    )
    result = counts.withColumn("ok", F.expr("actual = expected"))
    if strict:
        raise_on_violations(
            result.filter("NOT ok"), f"{name} does not have the expected number of rows"
        )
    return result


def check_line_counts(
    lines: DataFrame, manifest: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Validate each file's line count against the manifest. Missing and unlisted files also fail the check."""
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("actual_lines"))
    results = (
        line_counts.join(
            manifest.select("file_name", "expected_lines"), "file_name", "full"
        )
        .fillna({"actual_lines": 0})
        .withColumn("ok", F.expr("actual_lines <=> expected_lines"))
    )
    return (
        enforce_check(results, "ok", "Files differ from the manifest")
        if strict
        else results
    )


def check_sheet_entries(
    entries: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    min_ratings: int = MIN_SHEET_RATINGS,
) -> DataFrame:
    """Return one row of validation results per sheet. `entries` and `history` are raw, with invalid rows included.

    A sheet passes if it rates at least `min_ratings` movies, has no invalid or duplicate entries, and its user id is
    not in `history`. Movies missing from the catalog are counted but do not fail the check.
    """
    rating = F.col("rating")
    is_invalid = F.col("item_id").isNull() | (
        rating.isNotNull() & ~is_valid_rating(rating)
    )
    pair_stats = entries.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.bool_or(is_valid_rating(rating)).alias("rated"),
        F.count_if(is_invalid).alias("n_bad"),
    )
    known_items = catalog.select("item_id", F.lit(True).alias("known"))
    sheets = (
        lookup_join(pair_stats, known_items, KeyDistribution(entries, "item_id"))
        .groupBy("user_id")
        .agg(
            F.sum("n_rows").alias("n_entries"),
            F.expr("count(item_id) FILTER (WHERE rated)").alias("n_rated"),
            F.sum("n_bad").alias("n_bad"),
            F.expr("count(item_id) FILTER (WHERE n_rows > 1)").alias("n_repeated"),
            F.expr("count(item_id) FILTER (WHERE known IS NULL)").alias("n_unknown"),
        )
    )
    existing_users = (
        history.select("user_id").distinct().withColumn("id_taken", F.lit(True))
    )
    is_valid_sheet = (F.col("n_rated") >= min_ratings) & F.expr(
        "n_bad = 0 AND n_repeated = 0 AND NOT id_taken"
    )
    return (
        sheets.join(existing_users, "user_id", "left")
        .fillna({"id_taken": False})
        .withColumn("ok", is_valid_sheet)
    )
