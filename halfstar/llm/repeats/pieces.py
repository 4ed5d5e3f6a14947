"""Content-defined chunking of texts, such that identical windows always fall in chunks with the same anchor.

A window is a substring of the minimum repeat length. Its anchor is its minimizer: the smallest hash of any shorter,
fixed-length substring inside it, which depends only on the window's content. Adjacent windows usually share an anchor,
and together they form a chunk (a "piece").
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from halfstar.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    flatten_bytes,
    rolling_hash,
    rolling_min,
    spread,
)

# A segment is a whole text, or a chunk that is being re-chunked. `origin` is its byte offset in the text.
SEGMENT_KEYS = ["doc_id", "text_hash", "origin"]
PIECE_SCHEMA = (
    "doc_id bigint, text_hash bigint, origin int, start int, n_windows int, anchor bigint, digest bigint, "
    "may_overlap boolean"
)
_WINDOW_BATCH_SIZE = 1 << 15
_REFINEMENT = 12


@dataclass(frozen=True)
class Cutter:
    """Chunker for windows of `width` bytes, using anchors of `width - slack` bytes."""

    width: int
    slack: int

    def finer(self) -> "Cutter":
        """Return a cutter with longer, more selective anchors. At zero slack, only identical chunks share an anchor."""
        return Cutter(self.width, self.slack // _REFINEMENT)

    def pieces(self, segments: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split segments (`SEGMENT_KEYS` and bytes) into chunks, yielding batches of `PIECE_SCHEMA`.

        `digest` is a hash of the chunk's bytes. `may_overlap` flags chunks that contain their anchor twice; only these
        can contain the same window twice. A segment's chunks do not depend on neighbouring rows.
        """
        for batch in segments:
            data, bounds = flatten_bytes(batch["bytes"])
            rows, block_indices = spread(-(-np.diff(bounds) // _WINDOW_BATCH_SIZE))
            splits = np.append(
                bounds[rows] + block_indices * _WINDOW_BATCH_SIZE, len(data)
            )
            for blocks in bounded_slices(np.diff(splits), _WINDOW_BATCH_SIZE):
                offset = splits[blocks.start]
                if (
                    len(buffer := data[offset : splits[blocks.stop] + self.width - 1])
                    >= self.width
                ):
                    yield self._pieces_of(
                        buffer,
                        bounds - offset,
                        splits[blocks] - offset,
                        batch.select(SEGMENT_KEYS),
                    )

    def _pieces_of(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        splits: np.ndarray,
        segments: pa.RecordBatch,
    ) -> pa.RecordBatch:
        hashes = rolling_hash(
            data.astype(np.uint64) * GOLDEN_RATIO_64, self.width - self.slack
        )
        anchors = rolling_min(hashes, self.slack + 1)
        # Windows that cross a segment boundary form separate chunks, which are dropped.
        is_boundary = self._cuts(
            anchors, np.concatenate([splits, bounds - self.width + 1])
        )
        # The anchor occurs again if it slides out of the window but the next window still has the same anchor.
        anchor_repeats = (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
        chunk_bounds = np.flatnonzero(is_boundary)
        rows = bounds.searchsorted(chunk_bounds[:-1], "right") - 1
        in_segment = chunk_bounds[:-1] + self.width <= bounds[rows + 1]
        starts = chunk_bounds[:-1][in_segment]
        ends = chunk_bounds[1:][in_segment]
        rows = rows[in_segment]

        raw, overlap = data.tobytes(), self.width - 1
        contents = (
            raw[start : end + overlap]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        )
        parent_segments = segments.take(rows)
        columns = {
            "start": (
                starts - bounds[rows] + parent_segments["origin"].to_numpy()
            ).astype(np.int32),
            "n_windows": (ends - starts).astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "digest": np.fromiter(
                map(xxhash.xxh3_64_intdigest, contents), np.uint64
            ).view(np.int64),
            "may_overlap": np.logical_or.reduceat(anchor_repeats, chunk_bounds[:-1])[
                in_segment
            ],
        }
        return pa.record_batch(
            [*parent_segments.columns, *columns.values()], [*SEGMENT_KEYS, *columns]
        )

    def _cuts(self, anchors: np.ndarray, forced_splits: np.ndarray) -> np.ndarray:
        """Return a mask of the windows that start a chunk, followed by a True sentinel."""
        is_boundary = np.ones(len(anchors) + 1, bool)
        np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1:-1])
        is_boundary[
            forced_splits[(forced_splits > 0) & (forced_splits < len(anchors))]
        ] = True
        # Cap the chunk length, since the anchor never changes in periodic text.
        chunk_bounds = np.flatnonzero(is_boundary)
        for i in np.flatnonzero(np.diff(chunk_bounds) > self.slack + 1):
            is_boundary[chunk_bounds[i] : chunk_bounds[i + 1] : self.slack + 1] = True
        return is_boundary
