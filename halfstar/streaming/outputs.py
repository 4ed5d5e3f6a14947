"""Output tables with exactly-once micro-batch commits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.plans import clustering
from halfstar.plans.joins import lookup_join
from halfstar.sources.versioned import VersionedFolder

COMPACT_AFTER = 16


class BatchTables:
    """Tables that a stream updates atomically. `keys` defines their primary keys; tables without one are append-only.

    Tables are merge-on-read: a batch writes only changed rows, and readers take the latest row per key. Tiered
    compaction merges every `compact_after` versions that span the same number of batches. Readers therefore scan only a
    few dozen versions, and a row is rewritten only when the history grows by that factor. Compaction is skipped if no
    table has a key. Tables listed in `lookup_keys` are clustered on the given columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Mapping[str, Sequence[str]],
        compact_after: int = COMPACT_AFTER,
        lookup_keys: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        if compact_after < 2:
            raise ValueError(f"compact_after must be at least 2, not {compact_after}")
        self._folder = VersionedFolder(spark, path)
        self._keys = keys
        self._compact_after = compact_after
        self._looked_up_by = lookup_keys or {}

    def commit(self, batch_id: int, **updates: DataFrame) -> None:
        """Upsert one batch's rows into all tables. Replaying the last committed batch after a restart is a no-op."""
        label = f"batch-{batch_id}"
        latest = self._folder.latest()
        if latest and latest.label == label:
            return
        n_committed = latest.number if latest else 0
        first = n_committed + 2 - self._span_of(n_committed + 1)
        to_compact = (
            [v for v in self._folder.live_versions() if v.first >= first]
            if first <= n_committed
            else []
        )
        tables = {}
        for name in self._keys:
            df = updates[name].withColumn("_batch", F.lit(batch_id).cast("long"))
            if to_compact:
                df = self._latest(
                    name,
                    df.union(
                        self._folder.read_from(to_compact, name).select(*df.columns)
                    ),
                )
            tables[name] = (
                clustering.cluster_by_keys(df, cluster_keys)
                if (cluster_keys := self._looked_up_by.get(name))
                else df
            )
        self._folder.extend(label, to_compact, **tables)

    def is_blank(self) -> bool:
        """Return True if no batch has been committed yet."""
        return self._folder.latest() is None

    def read(
        self, name: str, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read a table's current rows, optionally filtered by `where` and semi-joined with `matching`.

        Both filters apply before the batches are merged, so on a keyed table they must reference only key columns. If
        the columns of `matching` are the table's clustering keys, only the pages containing those keys are read.
        """
        df = self._folder.read(name)
        if where is not None:
            df = df.filter(where)
        if matching is not None and matching.columns == self._looked_up_by.get(name):
            df = clustering.filter_by_keys(df, matching)
        elif matching is not None:
            df = lookup_join(df, matching.distinct(), matching.columns, "left_semi")
        return self._latest(name, df.drop(clustering.CLUSTER_COLUMN)).drop("_batch")

    def _span_of(self, version_number: int) -> int:
        """Return how many batches a version spans: the largest power of `compact_after` that divides its number."""
        span = 1
        while (
            any(self._keys.values())
            and version_number % (span * self._compact_after) == 0
        ):
            span *= self._compact_after
        return span

    def _latest(self, name: str, df: DataFrame) -> DataFrame:
        if not (key_columns := self._keys[name]):
            return df
        values = F.struct(
            *[column for column in df.columns if column not in key_columns]
        )
        return (
            df.groupBy(*key_columns)
            .agg(F.max_by(values, "_batch").alias("latest"))
            .select(*key_columns, "latest.*")
        )
