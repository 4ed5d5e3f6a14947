"""Append-only writes to the training table. Existing rows are never replaced or merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.validity import PAIR_KEYS
from halfstar.plans.scratch import materialize, scratch_scope
from halfstar.sources.versioned import VersionedFolder


def union_ratings(ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Union both tables without deduplicating, so a pair present in both appears twice."""
    return ratings.select(*PAIR_KEYS, "rating").unionByName(
        new_ratings.select(*PAIR_KEYS, "rating")
    )


def append_ratings(
    ratings: DataFrame, table_dir: str, origin: str, batch_name: str
) -> None:
    """Append ratings tagged with their `origin`. The write is idempotent for a given `batch_name`."""
    batch = ratings.select(*PAIR_KEYS, "rating", F.lit(origin).alias("origin"))
    VersionedFolder(ratings.sparkSession, table_dir).append(batch_name, ratings=batch)


def catch_up(snapshot: DataFrame, table_dir: str, origin: str) -> None:
    """Append the rows of a full `snapshot` that the table does not yet contain for that `origin`.

    Uses a multiset difference: a row that appears three times in the snapshot and twice in the table is added once.
    """
    folder = VersionedFolder(snapshot.sparkSession, table_dir)
    new_rows = snapshot.select(*PAIR_KEYS, "rating", F.lit(origin).alias("origin"))
    with scratch_scope(snapshot.sparkSession):
        if folder.latest():
            new_rows = materialize(
                new_rows.exceptAll(
                    folder.read("ratings").filter(F.col("origin") == origin)
                )
            )
            if new_rows.isEmpty():
                return
        folder.extend("catch-up", ratings=new_rows)


def read_training_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read all ratings appended to the training table."""
    return VersionedFolder(spark, table_dir).read("ratings")
