"""Find all repeated windows in a corpus, using a suffix array partitioned by anchor.

Chunks are first deduplicated by anchor and 64-bit digest, so even a passage in a third of all documents is sorted only
once. Only suffixes whose anchor still occurs more than once can match, so bytes are fetched only for those.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import flatten_bytes, run_offsets, spread
from halfstar.llm.grouping import shuffle_hash_join, drop_singleton_keys
from halfstar.llm.repeats.factors import longest_previous_factors, suffix_array
from halfstar.llm.repeats.pieces import PIECE_SCHEMA, SEGMENT_KEYS, Cutter
from halfstar.llm.repeats.slices import bind_once
from halfstar.plans.joins import KeyDistribution, lookup_join
from halfstar.plans.scratch import materialize, scratch_scope

# Target number of distinct chunks per suffix array. An anchor with more is split by re-chunking with longer anchors.
PIECES_PER_ARRAY = 512
_RUN = ["doc_id", "text_hash", "start", "n_windows"]
_RUN_SCHEMA = "doc_id bigint, text_hash bigint, start int, n_windows int"


def find_repeated_windows(
    segments: DataFrame, cutter: Cutter, keep_first: bool
) -> DataFrame:
    """Return runs (doc_id, text_hash, start, n_windows) of repeated windows; `keep_first` omits first occurrences."""
    with scratch_scope(segments.sparkSession) as keep:
        chunks = materialize(segments.mapInArrow(cutter.pieces, PIECE_SCHEMA))
        candidates = keep(
            drop_singleton_keys(chunks, "anchor", keep=F.col("may_overlap"))
        )

    location = F.struct(*_RUN, "origin")
    may_overlap = F.bool_or("may_overlap").alias("may_overlap")
    location_aggs = F.min(location).alias("first"), F.max(location).alias("last")
    deduped = candidates.groupBy("anchor", "digest").agg(*location_aggs, may_overlap)
    first_occurrences = materialize(
        deduped.selectExpr(
            "anchor", "may_overlap", "first.*", "first <> last AS has_copy"
        )
    )
    retained = (
        first_occurrences if keep_first else first_occurrences.filter("NOT has_copy")
    )
    duplicates = candidates.select(*_RUN).join(retained, _RUN, "left_anti")

    unresolved = materialize(
        drop_singleton_keys(first_occurrences, "anchor", keep=F.col("may_overlap"))
    )
    hot_anchors = materialize(
        unresolved.groupBy("anchor")
        .count()
        .filter(F.col("count") > PIECES_PER_ARRAY)
        .select("anchor")
    )
    chunk_data = _with_bytes(unresolved, segments, cutter.width)
    if cutter.slack and not hot_anchors.isEmpty():
        chunk_data = materialize(chunk_data)
        distribution = KeyDistribution(unresolved, "anchor")
        to_rechunk = lookup_join(
            chunk_data, hot_anchors, distribution, "left_semi"
        ).withColumnRenamed("start", "origin")
        to_rechunk = materialize(to_rechunk.select(*SEGMENT_KEYS, "bytes"))
        duplicates = duplicates.unionByName(
            find_repeated_windows(to_rechunk, cutter.finer(), keep_first)
        )
        chunk_data = lookup_join(chunk_data, hot_anchors, distribution, "left_anti")

    n_arrays = max(math.ceil(unresolved.count() / PIECES_PER_ARRAY), 1)
    grouped = chunk_data.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(n_arrays)))
    return duplicates.unionByName(
        grouped.applyInArrow(
            lambda group: _find_repeated_runs(group, cutter.width, keep_first),
            _RUN_SCHEMA,
        )
    )


def _with_bytes(chunks: DataFrame, segments: DataFrame, width: int) -> DataFrame:
    """Add each chunk's bytes, reading each segment once."""
    by_segment = chunks.groupBy(*SEGMENT_KEYS).agg(
        F.collect_list(F.struct("anchor", "start", "n_windows")).alias("pieces")
    )

    def add_bytes(data: Column, chunk: Column) -> Column:
        return chunk.withField(
            "bytes",
            data.substr(chunk.start - F.col("origin") + 1, chunk.n_windows + width - 1),
        )

    chunk_data = bind_once(
        F.col("bytes"),
        lambda data: F.transform("pieces", lambda chunk: add_bytes(data, chunk)),
    )
    return (
        shuffle_hash_join(by_segment, segments, SEGMENT_KEYS)
        .dropDuplicates(SEGMENT_KEYS)
        .select("doc_id", "text_hash", F.inline(chunk_data))
    )


def _find_repeated_runs(chunks: pa.Table, width: int, keep_first: bool) -> pa.Table:
    """Return the runs of repeated windows in `chunks`, which must include every distinct chunk of its anchors."""
    chunks = chunks.sort_by([(name, "ascending") for name in _RUN])
    data, bounds = flatten_bytes(chunks["bytes"].combine_chunks())
    chunk_indices, window_offsets = spread(chunks["n_windows"].to_numpy())

    positions, lcp = suffix_array(data, bounds[chunk_indices] + window_offsets, width)
    factors = longest_previous_factors(positions, lcp, width)
    if not keep_first:
        factors = np.maximum(factors, longest_previous_factors(-positions, lcp, width))
    is_repeat = np.zeros(len(positions), bool)
    is_repeat[positions] = factors >= width

    run_bounds = run_offsets(2 * chunk_indices + is_repeat)
    is_repeat_run = is_repeat[run_bounds[:-1]]
    starts = run_bounds[:-1][is_repeat_run]
    lengths = np.diff(run_bounds)[is_repeat_run]
    matched = chunks.select(_RUN).take(chunk_indices[starts])
    offsets = matched["start"].to_numpy() + window_offsets[starts]
    return pa.table(
        [
            matched["doc_id"],
            matched["text_hash"],
            offsets.astype(np.int32),
            lengths.astype(np.int32),
        ],
        _RUN,
    )
