"""Streaming file sources. The jobs also accept any other stream with the same columns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions.validity import is_rating_update
from halfstar.sources.datasets import SCHEMAS
from halfstar.sources.files import escape_glob
from halfstar.sources.rating_files import parse_rating_lines, select_raw_lines

BYTES_PER_BATCH = 64 << 30


def read_line_stream(
    spark: SparkSession, input_path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream parsed lines from incoming ratings files, in the same format as `read_ratings`."""
    return parse_rating_lines(
        select_raw_lines(_create_stream_reader(spark, bytes_per_batch).text(input_path))
    )


def read_table_stream(
    spark: SparkSession,
    input_path: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream incoming Parquet files using the schema of `table`, such as 'rating_changes'."""
    return (
        _create_stream_reader(spark, bytes_per_batch)
        .schema(SCHEMAS[table])
        .parquet(input_path)
    )


def read_dataset_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table from `data_dir`, stored as either a single file or a directory that receives new files."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    return read_table_stream(
        spark, f"{escape_glob(data_dir)}/{{{table}}}.parquet", table
    )


def extract_distinct_votes(changes: DataFrame) -> DataFrame:
    """Return the valid rating updates in a change feed, deduplicated by change_id with no time limit."""
    votes = changes.filter(is_rating_update()).drop("change_kind")
    return votes.mapInArrow(_deduplicate_locally, votes.schema).dropDuplicates(
        ["change_id"]
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew from resent changes, as streaming dropDuplicates has no map-side step."""
    for batch in batches:
        _, first_indices = np.unique(batch["change_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def _create_stream_reader(
    spark: SparkSession, bytes_per_batch: int
) -> DataStreamReader:
    # The default maxFileAge would skip late files with a modification time over a week older than the newest file's.
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
