"""Deduplication and upserts that keep the latest rating for each user-item pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.validity import PAIR_KEYS, is_valid_change, is_rating_update
from halfstar.plans.sizes import fits_broadcast
from halfstar.sources.versioned import VersionedFolder

# Compared field by field with nulls lowest: the latest timestamp takes precedence, then the highest change_id
# (so a change overrides a stored row that has none), then the highest rating.
_VERSION_ORDER_COLUMNS = ["rated_at", "change_id", "rating"]


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each pair's latest rating and version count. Null timestamps are oldest; ties go to the higher rating."""
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    pairs = ratings.groupBy(*PAIR_KEYS).agg(latest, F.count("*").alias("n_versions"))
    return pairs.select(*PAIR_KEYS, "latest.rating", "latest.rated_at", "n_versions")


def ratings_to_states(ratings: DataFrame) -> DataFrame:
    """Convert stored ratings to (user_id, item_id, rated_at, change_id, rating) state rows with a null change_id."""
    return ratings.withColumn("change_id", F.lit(None).cast("long")).select(
        *PAIR_KEYS, *_VERSION_ORDER_COLUMNS
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert valid change feed rows to state rows. A delete becomes a tombstone with a null rating."""
    valid_changes = changes.filter(is_valid_change())
    rating = F.when(is_rating_update(), F.col("rating"))
    return valid_changes.select(
        *PAIR_KEYS,
        F.col("changed_at").alias("rated_at"),
        "change_id",
        rating.alias("rating")
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each pair in a batch or stream, regardless of row order and duplicates."""
    return (
        states.groupBy(*PAIR_KEYS)
        .agg(F.max(F.struct(*_VERSION_ORDER_COLUMNS)).alias("newest"))
        .select(*PAIR_KEYS, "newest.*")
    )


class CurrentRatings:
    """A table with one rating per user-item pair, kept up to date from a change feed.

    Deleted pairs are retained as tombstones, so an older rating that arrives late cannot restore them.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._folder = VersionedFolder(spark, table_dir)

    def upsert(self, changes: DataFrame, initial: DataFrame | None = None) -> None:
        """Merge valid `changes` and quarantine invalid ones. An empty table is initialized from `initial`."""
        updates = changes_to_states(changes)
        invalid_changes = changes.filter(~is_valid_change())
        if self._folder.latest():
            merged = upsert_states(self._folder.read("ratings"), updates)
            invalid_changes = invalid_changes.unionByName(self.quarantine())
        else:
            merged = get_latest_states(
                updates
                if initial is None
                else updates.unionByName(ratings_to_states(initial))
            )
        self._folder.replace(ratings=merged, quarantine=invalid_changes.distinct())

    def ratings(self) -> DataFrame:
        """Return current ratings without tombstones. `change_id` is null where the initial rating still applies."""
        return (
            self._folder.read("ratings")
            .filter("rating IS NOT NULL")
            .select(*PAIR_KEYS, "rating", "rated_at", "change_id")
        )

    def quarantine(self) -> DataFrame:
        """Return the distinct changes that failed validation."""
        return self._folder.read("quarantine")


def upsert_states(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into a table with one row per pair. A small batch shuffles only the affected pairs."""
    if not fits_broadcast(updates):
        return get_latest_states(current.unionByName(updates))
    updated_keys = F.broadcast(updates.select(*PAIR_KEYS).distinct())
    affected_states = current.join(updated_keys, PAIR_KEYS, "left_semi").unionByName(
        updates
    )
    return current.join(updated_keys, PAIR_KEYS, "left_anti").unionByName(
        get_latest_states(affected_states)
    )
