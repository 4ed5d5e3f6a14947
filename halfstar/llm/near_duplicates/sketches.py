"""Per-text features for near-duplicate detection: LSH buckets, and shingles for exact comparison."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from halfstar.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    mix64,
    run_offsets,
    spread,
)
from halfstar.llm.blocks import map_text
from halfstar.llm.near_duplicates.darts import dart_signatures
from halfstar.llm.words import hash_shingles, hash_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    Similarity is the weighted Jaccard index of word shingles, each weighted by its frequency. A pair with
    similarity s shares no band with probability (1 - s**band_rows)**n_bands: by default 6e-5 at 0.8 and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_rows) < 1
        ):
            raise ValueError(
                f"The threshold must lie in (0, 1] and the sizes must be positive: {self}"
            )

    def buckets(self, text: Column | str) -> Column:
        """Return one hash per band of the text's signature, or an empty array if the text has no words."""
        return map_text(text, self._buckets, "array<bigint>")

    def shingles(self, text: Column | str) -> Column:
        """Return one hash per shingle occurrence, so the plain Jaccard index of two results is the weighted index."""
        return map_text(text, self._occurrences, "array<bigint>")

    def _buckets(self, texts: pa.Array) -> pa.Array:
        text_indices, shingles, counts = self._counted(texts)
        signatures = dart_signatures(
            text_indices, shingles, counts, len(texts), self.n_bands * self.band_rows
        )
        has_words = np.bincount(text_indices, minlength=len(texts)) > 0
        band_hashes = (
            mix64(signatures[has_words]).reshape(-1, self.band_rows).sum(axis=1)
        )
        return to_list_array(
            band_hashes.view(np.int64), sizes_to_offsets(has_words * self.n_bands)
        )

    def _occurrences(self, texts: pa.Array) -> pa.Array:
        text_indices, shingles, counts = self._counted(texts)
        shingle_indices, occurrence_indices = spread(counts)
        offsets = sizes_to_offsets(
            np.bincount(text_indices[shingle_indices], minlength=len(texts))
        )
        return to_list_array(
            shingles.view(np.int64)[shingle_indices] + occurrence_indices, offsets
        )

    def _counted(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, shingle hash, count) arrays for the distinct shingles of each text."""
        shingles = hash_shingles(hash_words(texts), self.shingle_words)
        for text_shingles in shingles.each():
            text_shingles.sort()
        text_indices, _ = spread(np.diff(shingles.bounds))
        offsets = run_offsets(shingles.hashes + text_indices.astype(np.uint64))
        return (
            text_indices[offsets[:-1]],
            shingles.hashes[offsets[:-1]],
            np.diff(offsets),
        )
