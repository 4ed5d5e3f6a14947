"""Filter and join helpers for selecting a small set of candidate rows from a corpus-sized table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.plans.joins import KeyDistribution


def drop_singleton_keys(
    df: DataFrame, key: str, keep: Column | None = None
) -> DataFrame:
    """Drop rows whose key occurs only once, unless they satisfy `keep`, in a single shuffle.

    Rows with hot keys are salted across tasks and kept without being counted, as are the few singleton keys that share
    a frequency estimate with them. `df` is read twice and should be materialized.
    """
    distribution = KeyDistribution(df, key)
    may_have_duplicates = (F.count("*").over(Window.partitionBy(key, "_salt")) > 1) | (
        distribution.ways() > 1
    )
    flagged_df = distribution.salted(df).withColumn(
        "_stays", may_have_duplicates if keep is None else may_have_duplicates | keep
    )
    return flagged_df.filter("_stays").select(*df.columns)


def shuffle_hash_join(
    build_df: DataFrame, probe_df: DataFrame, on: str | list[str]
) -> DataFrame:
    """Join a narrow `build_df` to a wide `probe_df`, such as document texts, with a shuffle hash join.

    `build_df` grows with the corpus, so it is never broadcast. Hashing it per partition avoids sorting `probe_df`.
    """
    return build_df.hint("shuffle_hash").join(probe_df, on)
