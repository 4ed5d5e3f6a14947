"""Training label validation and fold assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, label) row per document labelled 0 or 1, dropping invalid rows and conflicting labels."""
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    label_ranges = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("lowest"), F.max("label").alias("highest")
    )
    return label_ranges.filter("lowest = highest").selectExpr(
        "doc_id", "cast(lowest AS int) AS label"
    )


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Assign a fold that other tools can reproduce: the CRC-32 of the id as a string, modulo `n_folds`."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % n_folds
