"""Deduplication of movies listed under multiple catalog ids, which would split their ratings and popularity."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.plans.joins import lookup_join
from halfstar.plans.scratch import materialize


def build_canonical_id_map(movies: DataFrame) -> DataFrame:
    """Return (item_id, canonical_id, canonical_title, n_entries) per entry. Each title's smallest id is canonical.

    Titles are matched after normalizing whitespace, case and Unicode composition. Untitled entries are never merged.
    """
    normalized = movies.select(
        "item_id", "title", _normalize_title(F.col("title")).alias("spelling")
    )
    entries = materialize(
        normalized.withColumn("alone_as", F.expr("if(spelling = '', item_id, 0L)"))
    )
    groups = entries.groupBy("spelling", "alone_as").agg(
        F.min("item_id").alias("canonical_id"),
        F.min_by("title", "item_id").alias("canonical_title"),
        F.count("*").alias("n_entries"),
    )
    return lookup_join(entries, groups, ["spelling", "alone_as"]).drop(
        "spelling", "alone_as", "title"
    )


def apply_canonical_ids(ratings: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace each rating's item_id with its canonical_id. Ids missing from `id_map` are unchanged."""
    remapped_ids = id_map.where("item_id <> canonical_id").select(
        "item_id", "canonical_id"
    )
    joined = lookup_join(ratings, materialize(remapped_ids), "item_id")
    return joined.withColumn("item_id", F.coalesce("canonical_id", "item_id")).select(
        *ratings.columns
    )


def _normalize_title(title: Column) -> Column:
    # Spark has no Unicode normalization, and its uppercasing can depend on the JVM locale.
    def to_nfc_upper(titles: pd.Series) -> pd.Series:
        return titles.astype(object).str.normalize("NFC").str.upper()

    cleaned_title = F.trim(
        F.regexp_replace(
            F.coalesce(F.make_valid_utf8(title), F.lit("")), r"[\x00-\x20]+", " "
        )
    )
    return F.pandas_udf(to_nfc_upper, "string")(cleaned_title)
