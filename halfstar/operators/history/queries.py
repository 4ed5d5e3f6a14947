"""Rating maintenance queries over a data directory. Without a `table_dir`, the output table is session-scoped."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.validity import filter_valid_ratings
from halfstar.operators.history.appends import catch_up, read_training_table
from halfstar.operators.history.versions import CurrentRatings, get_latest_ratings
from halfstar.plans.scratch import scratch_path
from halfstar.sources.datasets import load, load_train


def append_sheet_ratings(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Build the training table from the rating history and the rating sheets. A rerun appends only new rows."""
    table_dir = table_dir or scratch_path(spark, "training")
    catch_up(load_train(spark, data_dir), table_dir, origin="history")
    catch_up(
        filter_valid_ratings(load(spark, data_dir, "sheet_entries")),
        table_dir,
        origin="sheet",
    )
    return read_training_table(spark, table_dir)


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to the latest rating per user-item pair, as required for evaluation."""
    return get_latest_ratings(load_train(spark, data_dir))


def upsert_rating_changes(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes to the history, and return the merged table."""
    table = CurrentRatings(spark, table_dir or scratch_path(spark, "current"))
    table.upsert(
        load(spark, data_dir, "rating_changes"), initial=load_train(spark, data_dir)
    )
    return table.ratings()
