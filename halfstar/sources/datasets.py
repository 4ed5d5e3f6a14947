"""Schemas and readers for a rating service's Parquet tables, each stored as NAME.parquet in one data directory.

The comments list every constraint that the queries assume. Otherwise, any column may contain nulls, duplicates and
invalid values. Timestamps have no time zone and are interpreted as UTC.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.validity import filter_valid_ratings

_RATINGS_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz"
)

SCHEMAS = {
    # The rating history, used to train most models.
    "ratings": _RATINGS_SCHEMA,
    # The test set for the history. Ids and ratings are non-null, and (user_id, item_id) is unique.
    "holdout_ratings": _RATINGS_SCHEMA,
    # Raw lines of delivered ratings files, each with its file name and file role (train or test).
    "rating_lines": "line_id bigint, file_name string, file_role string, raw_line string",
    # The line count declared by the sender, with one row per file.
    "file_manifest": "file_name string, expected_lines bigint",
    # The catalog, with one row per item_id.
    "movies": "item_id bigint, title string",
    # Raw lines of one new user's rating sheet.
    "sheet_lines": "line_id bigint, raw_line string",
    # Parsed rating sheets of many new users. user_id is non-null; a null rating means not yet seen.
    "sheet_entries": "user_id bigint, item_id bigint, rating double",
    # Change events that add (rate) or delete (remove) ratings. change_id and arrived_at are non-null, and a
    # redelivered event is an exact duplicate.
    "rating_changes": (
        "change_id bigint, user_id bigint, item_id bigint, change_kind string, rating double, "
        "changed_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    # User-item pairs to score, with one row per request_id. requested_at is non-null.
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp_ntz",
    # Test set predictions submitted by external models, identified by model_name.
    "outside_scores": "model_name string, user_id bigint, item_id bigint, prediction double",
    # Repeated duration measurements of each prediction method, by evaluation run.
    "method_timings": "timing_id bigint, run_id bigint, method_name string, duration_us double",
}


def table_paths(data_dir: str, *table_names: str) -> list[str]:
    """Return the paths of the given tables under `data_dir`."""
    return [f"{data_dir}/{table_name}.parquet" for table_name in table_names]


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at `path` with the schema of `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table as stored, including invalid rows."""
    return read_table(spark, *table_paths(data_dir, table_name), table_name)


def load_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the rating history."""
    return filter_valid_ratings(load(spark, data_dir, "ratings"))


def load_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the holdout ratings."""
    return filter_valid_ratings(load(spark, data_dir, "holdout_ratings"))
