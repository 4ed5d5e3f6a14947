"""Assign documents to shards of nearly equal byte size, keeping each group of documents in one shard.

Group sizes are aggregated first, then balanced with the largest differencing method in hash buckets (`lane`) of bounded
size. Large groups are assigned first, as they would be in a single run. Each bucket then corrects its proportional
share of the current load imbalance, and one bucket is assigned last to correct whatever imbalance remains.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.shards.differencing import difference
from halfstar.plans.joins import KeyDistribution, lookup_join
from halfstar.plans.ranking import with_row_numbers
from halfstar.plans.scratch import materialize, scratch_scope

GROUPS_PER_LANE = 8192
# A group counts as large if fewer than this many groups of its size would fill one shard's share of a bucket.
_GRAIN = 8


def assign_shards(
    docs: DataFrame, n_shards: int, group: Column | str = "text"
) -> DataFrame:
    """Return (doc_id, size, text_crc32, shard, slot) for each row. Rows with the same `group` share a shard.

    `size` is the UTF-8 byte length plus one for a separator, and the checksum lets readers verify the shard. `slot` is
    the 0-based row number within the shard, ordered by doc_id (nulls first); duplicate rows each get their own. A null
    text or group is treated as empty. A group above the target shard size is not split; the other shards are balanced.
    """
    with scratch_scope(docs.sparkSession) as keep:
        rows = materialize(
            docs.select("doc_id", row_size(), text_checksum(), _digest(group))
        )
        assignments = _assign_groups(rows, n_shards).select("digest", "shard")
        assigned = materialize(lookup_join(rows, assignments, "digest").drop("digest"))
        numbered = with_row_numbers(
            assigned,
            [F.col("doc_id"), F.col("text_crc32"), F.col("size")],
            by=["shard"],
        )
        return keep(numbered.withColumn("slot", F.col("place") - 1).drop("place"))


def with_shards(
    docs: DataFrame, n_shards: int, group: Column | str = "text"
) -> DataFrame:
    """Add or replace the `shard` column as computed by `assign_shards`, preserving all rows and other columns."""
    with scratch_scope(docs.sparkSession) as keep:
        groups = keep(_assign_groups(docs.select(row_size(), _digest(group)), n_shards))
    rows = docs.select("doc_id", _digest(group), F.struct("*").alias("row"))
    assigned = lookup_join(
        rows,
        groups.drop("size"),
        KeyDistribution(rows, "digest", counts=groups.drop("shard")),
    )
    return assigned.select(
        F.col("row").withField("shard", F.col("shard")).alias("row")
    ).select("row.*")


def row_size() -> Column:
    """Return the `size` column: the text's UTF-8 byte length plus one for a separator."""
    return (F.zeroifnull(F.octet_length("text")).cast("bigint") + 1).alias("size")


def text_checksum() -> Column:
    """Return the `text_crc32` column: the unsigned CRC-32 of the text's UTF-8 bytes."""
    return F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")


def _digest(group: Column | str) -> Column:
    return F.unhex(F.sha2(F.concat_ws("", group), 256)).alias("digest")


def _assign_groups(rows: DataFrame, n_shards: int) -> DataFrame:
    """Group (digest, size) rows by digest and return (digest, size, shard) for each group."""
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    balancer = _ShardBalancer(n_shards)
    balancer.deal(materialize(rows.groupBy("digest").agg(F.sum("size").alias("size"))))
    return reduce(DataFrame.union, balancer.dealt)


class _ShardBalancer:
    """Assigns groups to shards, tracking the bytes per shard and the (digest, size, shard) assignments so far."""

    def __init__(self, n_shards: int) -> None:
        self.loads = np.zeros(n_shards, np.int64)
        self.dealt: list[DataFrame] = []
        self._lane_size = max(GROUPS_PER_LANE, 4 * _GRAIN * n_shards)

    def deal(self, groups: DataFrame) -> None:
        n_groups, total, max_size = groups.agg(
            F.count("*"), F.sum("size"), F.max("size")
        ).first()
        n_buckets = math.ceil(n_groups / self._lane_size)
        if n_buckets > 1:
            # At most a quarter of the groups can exceed this threshold, so the recursion is shallow.
            threshold = total / n_buckets / len(self.loads) / _GRAIN
            if max_size > threshold:
                self.deal(groups.filter(F.col("size") > threshold))
                self.deal(groups.filter(F.col("size") <= threshold))
                return
        bucketed = groups.withColumn(
            "lane", F.pmod(F.xxhash64("digest"), F.lit(max(n_buckets, 1)))
        )
        if n_buckets > 1:
            self._level(bucketed.filter("lane > 0"), total)
        self._level(bucketed.filter("lane = 0"))

    def _level(self, groups: DataFrame, total: int | None = None) -> None:
        """Assign groups so each bucket corrects the imbalance in proportion to its share of `total` (fully if None)."""
        imbalance = self.loads - self.loads.min()

        def balance_bucket(bucket: pa.Table) -> pa.Table:
            bucket = bucket.select(["digest", "size"]).sort_by("digest")
            sizes = bucket["size"].to_pylist()
            fraction = sum(sizes) / total if total else 1
            return bucket.append_column(
                "shard", pa.array(difference(sizes, (imbalance * fraction).tolist()))
            )

        assignments = materialize(
            groups.groupBy("lane").applyInArrow(
                balance_bucket, "digest binary, size bigint, shard int"
            )
        )
        for shard, size in assignments.groupBy("shard").sum("size").collect():
            self.loads[shard] += size
        self.dealt.append(assignments)
