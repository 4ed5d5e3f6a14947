"""Helpers for building small test inputs: DataFrames, Parquet tables and text files."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.datasets import SCHEMAS

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"
# Fail every broadcast size check, so small inputs exercise the salting and materialization paths used for large ones.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01, e.g. `at(days=2, hours=5)`."""
    return datetime(2024, 1, 1) + timedelta(**offset)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = RATINGS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is either a DDL string or a table name in `SCHEMAS`."""
    return spark.createDataFrame(
        create_arrow_table(rows, SCHEMAS.get(schema, schema)),
        SCHEMAS.get(schema, schema),
    )


def write_data_dir(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to `data_dir` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_to_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_to_table(data_dir: Path | str, table: str, rows: Iterable[Sequence]) -> None:
    """Append rows to a table in `data_dir` as a new Parquet file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write, then rename, so a running stream never reads a partial file. Spark ignores underscore-prefixed names.
    pq.write_table(create_arrow_table(rows, SCHEMAS[table]), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_valid_ratings(data_dir: str, table: str = "ratings") -> pd.DataFrame:
    """Read the valid (user_id, item_id, rating) rows that the models use, without Spark."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=["user_id", "item_id", "rating"]
    ).drop_null()
    return rows.to_pandas().query("1 <= rating <= 5")
