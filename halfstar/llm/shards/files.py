"""Store shards as directories of Parquet files, with a manifest for verifying copies.

PATH/documents/shard=0/   the rows, sorted by doc_id when the files are read in part-number order
PATH/manifest/            one JSON line per shard; written last, so an interrupted export has no manifest
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.llm.shards.assignment import row_size, text_checksum, with_shards

_MANIFEST_SCHEMA = "shard int, n_rows bigint, size bigint, checksum bigint"


def write_shards(
    docs: DataFrame, path: str, n_shards: int, group: Column | str = "text"
) -> DataFrame:
    """Write all rows and columns to the new directory `path` in `assign_shards` slot order, and return the manifest.

    Each shard is range-partitioned, so its number of write tasks scales with its size. An existing `shard` column is
    replaced. Empty shards have no directory and no manifest entry.
    """
    # The last sort key lets range partitioning split up a row that is duplicated millions of times.
    sort_keys = ["shard", "doc_id", text_checksum(), row_size(), F.spark_partition_id()]
    with_shards(docs, n_shards, group).orderBy(*sort_keys).write.partitionBy(
        "shard"
    ).parquet(f"{path}/documents")
    _compute_manifest(docs.sparkSession, path).coalesce(1).write.json(
        f"{path}/manifest"
    )
    return read_manifest(docs.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return (shard, n_rows, size, checksum), where the checksum is the sum of the texts' CRC-32 modulo 2**32."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{path}/manifest").orderBy("shard")


def verify_shards(spark: SparkSession, path: str) -> DataFrame:
    """Scan all texts and return the manifest, or raise `DataCheckError` if any text was lost, added or changed."""
    manifest = read_manifest(spark, path)
    mismatches = set(manifest.collect()) ^ set(_compute_manifest(spark, path).collect())
    if mismatches:
        raise DataCheckError(
            f"shards {sorted({row.shard for row in mismatches})} differ from their manifest"
        )
    return manifest


def _compute_manifest(spark: SparkSession, path: str) -> DataFrame:
    docs = spark.read.schema("text string, shard int").parquet(f"{path}/documents")
    rows = docs.select("shard", row_size(), text_checksum())
    checksum = (
        (F.sum(F.col("text_crc32").cast("decimal(28)")) % (1 << 32))
        .cast("bigint")
        .alias("checksum")
    )
    return rows.groupBy("shard").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("size"), checksum
    )
