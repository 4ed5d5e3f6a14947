"""Exact-substring deduplication: remove every byte covered by a long substring that is repeated in the corpus.

Texts are compared as UTF-8 bytes, and null text is treated as empty. Matches may overlap and may occur within one
document, but never cross document boundaries. All matches are computed on the original input, not on the result of
other removals. With `keep_first`, the first occurrence is preserved, ordered by doc_id (nulls last) and then offset.

Rows with the same doc_id and text are treated as one document: they get the same result and do not count as repeats of
each other. Rows that share only a doc_id are separate documents, in an arbitrary but deterministic order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.repeats.pieces import Cutter
from halfstar.llm.repeats.slices import remove_spans, align_to_char_boundaries
from halfstar.llm.repeats.windows import find_repeated_windows
from halfstar.plans.scratch import scratch_scope

MIN_BYTES = 200
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_MAX_DOC_ID = (1 << 63) - 1


def cut_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, *, keep_first: bool = True
) -> DataFrame:
    """Return (doc_id, n_bytes, spans, kept) per row, with its merged removed spans (start, end) and remaining bytes."""
    return _with_repeat_spans(
        docs.select("doc_id", "text"), min_bytes, keep_first
    ).select(
        "row.doc_id",
        F.length(_to_bytes("row.text")).cast("bigint").alias("n_bytes"),
        "spans",
        remove_spans(_to_bytes("row.text"), F.col("spans")).alias("kept"),
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, *, keep_first: bool = True
) -> DataFrame:
    """Remove repeated substrings from `text`, preserving all rows and columns. Partly matched characters are kept."""
    data = _to_bytes("row.text")
    deduped_text = remove_spans(
        data, align_to_char_boundaries(data, F.col("spans"))
    ).cast("string")
    row = F.col("row").withField(
        "text", F.when(F.size("spans") > 0, deduped_text).otherwise(F.col("row.text"))
    )
    return (
        _with_repeat_spans(docs, min_bytes, keep_first)
        .select(row.alias("row"))
        .select("row.*")
    )


def _with_repeat_spans(docs: DataFrame, min_bytes: int, keep_first: bool) -> DataFrame:
    """Return (row, spans): a struct of all input columns, and the byte spans to remove."""
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    key_cols = [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]
    segments = docs.select(
        *key_cols, F.lit(0).alias("origin"), _to_bytes("text").alias("bytes")
    )
    # Anchors a third of a window long rarely match by chance, and yield about one chunk per third of a window.
    cutter = Cutter(min_bytes, slack=2 * min_bytes // 3)
    with scratch_scope(docs.sparkSession) as keep:
        spans = keep(
            _merge_spans(find_repeated_windows(segments, cutter, keep_first), min_bytes)
        )
    rows = docs.select(*key_cols, F.struct("*").alias("row")).join(
        spans.hint("shuffle_hash"), _DOCUMENT_KEYS, "left"
    )
    return rows.select("row", F.coalesce("spans", F.array()).alias("spans"))


def _merge_spans(runs: DataFrame, width: int) -> DataFrame:
    """Merge runs of repeated windows into a sorted list of maximal byte spans for each document that has any."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    ranges = runs.withColumn("end", F.col("start") + F.col("n_windows") + width - 1)
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = ranges.withColumn(
        "span", F.count_if(F.col("start") > prev_max_end).over(doc_window)
    )
    spans = numbered.groupBy(*_DOCUMENT_KEYS, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _to_bytes(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit("")).cast("binary")
