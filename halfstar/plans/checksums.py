"""Checksums for detecting changes to a table's contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprint(rows: DataFrame) -> str:
    """Return a short checksum that is independent of row order and file layout. Duplicate rows affect it."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    n_rows, hash_sum = rows.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{n_rows}.{int(hash_sum or 0) % 2**64:016x}"
