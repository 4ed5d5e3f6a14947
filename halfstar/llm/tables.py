"""The Parquet tables of a corpus, each stored as NAME.parquet in one data directory.

documents   doc_id, text, and any additional columns
labels      doc_id, quality, toxic: 0 or 1, for a subset of the documents
benchmark   item_id, text: test items that must be excluded from the training data
embeddings  vec_id, embedding
pages       page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from Parquet without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
