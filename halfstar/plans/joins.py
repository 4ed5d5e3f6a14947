"""Equi-joins that handle skewed join keys.

A lookup table that passes the size check is broadcast. Otherwise each hot key is salted in proportion to its row
count, and only the lookup rows for those keys are replicated. Adaptive query execution alone is not enough: it
cannot split a join whose other side is an aggregate on the same key, which is true of nearly every join here.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from halfstar.plans.scratch import materialize
from halfstar.plans.sizes import (
    MAX_SHARES,
    fits_broadcast,
    n_shares,
    get_shuffle_partitions,
)

BUCKETS_PER_SHARE = 16
MEMBERS_PER_SLICE = 1024


def row_salt(rows: DataFrame) -> Column:
    """Return a salt that varies across rows with the same key, including duplicates in different input partitions.

    It hashes the partition id, integer and timestamp columns, and the stored `rating`. It depends on neither row order
    nor floating-point sums, so a retried task sends each row to the same partition.
    """
    exact_types = (IntegralType, TimestampType, TimestampNTZType)
    columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, exact_types) or field.name == "rating"
    ]
    return F.xxhash64(F.spark_partition_id(), *columns)


class KeyDistribution:
    """The distribution of a table's rows over a key. Computed lazily and at most once.

    Keys are counted in a fixed number of hash buckets, so the aggregate stays small at any scale. If `counts` is
    given (the key columns, with the row count as the last column), it is used instead of scanning `rows`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: str | Sequence[str],
        counts: DataFrame | None = None,
    ) -> None:
        self.rows = rows
        self._counts = counts
        self.keys = [keys] if isinstance(keys, str) else list(keys)

    def is_skewed(self) -> bool:
        """Return whether any key is hot."""
        return bool(self._hot_buckets)

    def ways(self) -> Column:
        """Return the number of salt values for the row's key: 1 unless it is hot."""
        cases = [
            F.when(self._bucket().isin(buckets), n_salts)
            for n_salts, buckets in self._hot_buckets.items()
        ]
        return F.coalesce(*cases, F.lit(1))

    def salted(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's `_salt` values."""
        return rows.withColumn("_salt", F.pmod(row_salt(rows), self.ways()).cast("int"))

    def replicated(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per `_salt` value of its key."""
        # Equal keys only have equal hashes if their types match.
        typed = lookup_df.withColumns(
            {
                key: F.col(key).try_cast(self.rows.schema[key].dataType)
                for key in self.keys
            }
        )
        return typed.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self.ways() - 1))
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(*self.keys), F.lit(BUCKETS_PER_SHARE * n_shares(self.rows))
        )

    @cached_property
    def _hot_buckets(self) -> dict[int, list[int]]:
        """Buckets larger than one share, keyed by salt count (their size in shares, rounded up to a power of two)."""
        weighted = (
            self.rows.select(*self.keys, F.lit(1).alias("_rows"))
            if self._counts is None
            else self._counts
        )
        counts = dict(
            weighted.groupBy(self._bucket()).sum(weighted.columns[-1]).collect()
        )
        rows_per_share = sum(counts.values()) / n_shares(self.rows)
        hot_buckets = defaultdict(list)
        for bucket, count in sorted(counts.items()):
            if count > rows_per_share:
                hot_buckets[2 ** math.ceil(math.log2(count / rows_per_share))].append(
                    bucket
                )
        return hot_buckets


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | KeyDistribution,
    how: str = "left",
    *,
    costly: bool = False
) -> DataFrame:
    """Join possibly skewed `rows` to `lookup_df`, which has one row, or a small bounded number, per key.

    `on` is the join keys, or a `KeyDistribution` from a cheaper table with the same distribution. `how` is inner, left,
    left_semi or left_anti. Set `costly` to materialize `rows` instead of recomputing them for skew detection.
    """
    distribution = on if isinstance(on, KeyDistribution) else KeyDistribution(rows, on)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), distribution.keys, how)
    if costly:
        rows = materialize(rows)
        distribution = KeyDistribution(rows, distribution.keys)
    if not distribution.is_skewed():
        return rows.join(lookup_df, distribution.keys, how)
    return _join_salted(distribution.salted(rows), lookup_df, distribution, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` passes the size check, and a sort-merge join otherwise.

    Spark's automatic broadcast relies on compressed file sizes, so it can collect millions of rows to the driver.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def fan_out_join(
    rows: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    member_col: str,
    group_size: Column,
) -> DataFrame:
    """Join each row to all `members` of its group, handling skew on both sides.

    The output is much larger than the input, so even a small input uses all shuffle partitions. Large groups are split
    into slices by `member_col`. `group_size` is an estimate, and must evaluate to the same value on both sides.
    """
    n_partitions = get_shuffle_partitions(rows)
    duplicate_cols = set(rows.columns).intersection(members.columns).difference(on)
    if fits_broadcast(members):
        return rows.repartition(n_partitions, row_salt(rows)).join(
            F.broadcast(members.drop(*duplicate_cols)), list(on)
        )
    n_slices = F.least(F.ceil(group_size / MEMBERS_PER_SLICE), F.lit(MAX_SHARES))
    sliced_members = members.withColumn(
        "_slice", F.pmod(F.xxhash64(member_col), n_slices)
    ).drop(*duplicate_cols)
    replicated_rows = rows.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
    distribution = KeyDistribution(replicated_rows, [*on, "_slice"])
    partitioned = distribution.salted(replicated_rows).repartition(
        n_partitions, *distribution.keys, "_salt"
    )
    return _join_salted(partitioned, sliced_members, distribution, "inner").drop(
        "_slice"
    )


class RepeatedLookup:
    """Joins the same rows to successive lookup tables, as in iterative algorithms, shuffling the rows at most once."""

    def __init__(self, rows: DataFrame, on: str | Sequence[str]) -> None:
        self._load = KeyDistribution(rows, on)
        self._placed: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._placed is not None:
            self._placed.unpersist()

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to `lookup_df`, with the same result as `lookup_join`."""
        distribution = self._load
        if fits_broadcast(lookup_df):
            return distribution.rows.join(
                F.broadcast(lookup_df), distribution.keys, how
            )
        if self._placed is None:
            keys = [*distribution.keys, "_salt"]
            partitioned = distribution.salted(distribution.rows).repartition(
                get_shuffle_partitions(distribution.rows), *keys
            )
            self._placed = partitioned.sortWithinPartitions(*keys).persist()
        return _join_salted(self._placed, lookup_df, distribution, how)


def _join_salted(
    salted_df: DataFrame, lookup_df: DataFrame, distribution: KeyDistribution, how: str
) -> DataFrame:
    return salted_df.join(
        distribution.replicated(lookup_df), [*distribution.keys, "_salt"], how
    ).drop("_salt")
