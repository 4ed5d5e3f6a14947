"""Size estimates for choosing a join strategy, based on file sizes and Parquet footers. No row data is read."""

import re
from dataclasses import dataclass, field
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.files import read_parquet_size

MAX_SHARES = 1 << 14
SHARES_PER_TASK = 4
DECODED_PER_STORED_BYTE = 8

_MAX_FOOTERS = 16
_BYTE_SIZE_PATTERN = re.compile(r"(-?\d+)\s*([kmgtp]?)b?")
_BYTES_PER_UNIT = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the shuffle partition count at which each decoded partition of `df` is about one input split."""
    n_bytes = sum(
        size
        for leaf, size in _get_plan_inputs(df)
        if leaf.nodeName() == "LogicalRelation"
    )
    n_splits = (
        DECODED_PER_STORED_BYTE
        * n_bytes
        // _get_conf_bytes(df, "spark.sql.files.maxPartitionBytes")
        + 1
    )
    return max(get_shuffle_partitions(df), min(n_splits, MAX_SHARES))


def n_shares(df: DataFrame) -> int:
    """Return the number of equal shares used for skew detection. A key with more than one share of the rows is hot."""
    return min(SHARES_PER_TASK * get_shuffle_partitions(df), MAX_SHARES)


def estimate_max_output_files(df: DataFrame) -> int:
    """Estimate the maximum useful output file count: one per core or one per megabyte of input, whichever is more."""
    n_bytes = sum(size for _, size in _get_plan_inputs(df))
    return max(df.sparkSession.sparkContext.defaultParallelism, n_bytes >> 20)


def has_hash_join(df: DataFrame) -> bool:
    """Check the plan for a shuffled hash join, which holds a memory page per partition until its task ends."""
    return "ShuffledHashJoin" in df._jdf.queryExecution().sparkPlan().toString()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the inputs of `df` are small enough to broadcast, both on disk and decoded.

    Each input must be within the session's broadcast threshold. Since a small file can hold any number of duplicate
    rows, the total Parquet row count times the row width of `df` must also be within `DECODED_PER_STORED_BYTE` times
    the threshold. This bound holds for plans that only filter, aggregate or add columns. A plan that multiplies rows
    must be materialized first. An input of unknown size is treated as too large.
    """
    threshold = _get_conf_bytes(df, "spark.sql.autoBroadcastJoinThreshold")
    scans = set()
    for leaf, n_bytes in _get_plan_inputs(df):
        if n_bytes > threshold:
            return False
        if (
            leaf.nodeName() == "LogicalRelation"
            and (relation := leaf.relation()).toString().lower() == "parquet"
        ):
            files = relation.inputFiles()
            first_files = tuple(
                files[i] for i in range(min(len(files), _MAX_FOOTERS + 1))
            )
            scans.add(_ParquetScan(first_files, n_bytes, df.sparkSession, relation))
    row_width = df._jdf.schema().defaultSize()
    decoded_bytes = sum(
        max(n_rows * row_width, encoded_bytes)
        for n_rows, encoded_bytes in map(_measure_scan, scans)
    )
    return decoded_bytes <= DECODED_PER_STORED_BYTE * threshold


def _get_conf_bytes(df: DataFrame, key: str) -> int:
    number, unit = _BYTE_SIZE_PATTERN.fullmatch(
        df.sparkSession.conf.get(key).strip().lower()
    ).groups()
    return int(number) * _BYTES_PER_UNIT[unit]


def _get_plan_inputs(df: DataFrame) -> list[tuple[JavaObject, int]]:
    """Return the leaf nodes of the analyzed plan, each with its stored size in bytes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        (leaf, int(str(leaf.stats().sizeInBytes())))
        for leaf in map(leaves.apply, range(leaves.size()))
    ]


@dataclass(frozen=True)
class _ParquetScan:
    """A small Parquet input, identified by its first few files and its size on disk."""

    first_files: tuple[str, ...]
    n_bytes: int
    spark: SparkSession = field(compare=False)
    relation: JavaObject = field(compare=False)


@lru_cache(maxsize=256)
def _measure_scan(scan: _ParquetScan) -> tuple[int, int]:
    """Return a scan's row count and encoded bytes. Reads footers on the driver, or runs a Spark job for many files."""
    if len(scan.first_files) > _MAX_FOOTERS:
        return (
            scan.spark._jsparkSession.baseRelationToDataFrame(scan.relation).count(),
            scan.n_bytes,
        )
    sizes = [
        read_parquet_size(scan.spark.sparkContext, uri) for uri in scan.first_files
    ]
    return sum(n_rows for n_rows, _ in sizes), sum(n_bytes for _, n_bytes in sizes)
