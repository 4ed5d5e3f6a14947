"""Hash-clustered tables that support data skipping for key lookups.

Rows are sorted by a hash of the key. A lookup converts its keys to hash ranges, which Parquet checks against the
min/max statistics of each file and page. The ranges widen as keys are added, until the lookup becomes a full scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.plans.joins import lookup_join

CLUSTER_COLUMN = "_cluster"
MAX_RANGES = 128
_N_HASHES = 1 << 32


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a key hash column and sort by it. The result must be written in this order."""
    return df.withColumn(CLUSTER_COLUMN, F.hash(*keys)).orderBy(CLUSTER_COLUMN)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a stored `cluster_by_keys` table to the rows matching `keys_df`, which has only the key columns."""
    key_hash = F.hash(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns]
    )
    ranges = compute_covering_ranges(keys_df, key_hash, _N_HASHES // MAX_RANGES)
    if sum(high - low for low, high in ranges) < _N_HASHES / 2:
        df = df.filter(in_ranges(F.col(CLUSTER_COLUMN), ranges))
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi").select(
        *df.drop(CLUSTER_COLUMN).columns
    )


def compute_covering_ranges(
    df: DataFrame, column: Column, width: int
) -> list[tuple[int, int]]:
    """Return at most `MAX_RANGES` (low, high) ranges covering all values of `column`. Outliers get their own range."""
    buckets = df.filter(column.isNotNull()).groupBy(
        F.pmod(F.floor(column / width), F.lit(MAX_RANGES))
    )
    return sorted(
        (low, high)
        for _, low, high in buckets.agg(F.min(column), F.max(column)).collect()
    )


def in_ranges(column: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Test whether `column` is in one of the sorted ranges, using a binary search that supports predicate pushdown."""
    if len(ranges) <= 1:
        return column.between(*ranges[0]) if ranges else F.lit(False)
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    in_lower = column <= max(high for _, high in lower)
    in_upper = column >= upper[0][0]
    return (in_lower & in_ranges(column, lower)) | (in_upper & in_ranges(column, upper))
