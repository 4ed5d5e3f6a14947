"""Features that compare how well two zstandard dictionaries compress each window of a text.

Before compression, each word is encoded as two fixed-width hashes, one for its stem and one for the full word. On raw
text, chance syllable matches in one dictionary affect the compressed length more than a discriminative word does.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from halfstar.llm.arrays import sizes_to_offsets, spread
from halfstar.llm.words import RaggedHashes, hash_word_prefixes

STEM_CHARS = 5
WINDOW_WORDS = 48
_COMPRESSION_LEVEL = 5
# zstd stores a window uncompressed if it would save only a few bytes. Zero padding puts every window over that minimum.
_PADDING = bytes(64)
# Pad the dictionary, because zstd does not search its ends for matches.
_MARGIN = b"\xff" * 16


def encode_words(texts: pa.Array) -> RaggedHashes:
    """Encode each word of each text as a (stem hash, word hash) pair."""
    return hash_word_prefixes(texts, (STEM_CHARS, None))


@dataclass(frozen=True)
class DictionaryPair:
    """Compression dictionaries for non-toxic and toxic text, stored as arrays of hash codes."""

    ordinary: np.ndarray
    toxic: np.ndarray

    def evidence(self, encoded: RaggedHashes) -> np.ndarray:
        """Return each text's max and mean bytes saved per window by the toxic dictionary, as signed square roots."""
        n_windows = np.maximum(np.diff(encoded.bounds) - 1, 0) // WINDOW_WORDS + 1
        text_indices, window_indices = spread(n_windows)
        starts = encoded.bounds[text_indices] + window_indices * WINDOW_WORDS
        ends = np.minimum(starts + WINDOW_WORDS, encoded.bounds[text_indices + 1])
        windows = [
            encoded.hashes[start:end].tobytes() + _PADDING
            for start, end in zip(starts, ends, strict=True)
        ]
        savings = _compressed_lengths(windows, self.ordinary) - _compressed_lengths(
            windows, self.toxic
        )
        offsets = sizes_to_offsets(n_windows)[:-1]
        stats = np.stack(
            [
                np.maximum.reduceat(savings, offsets),
                np.add.reduceat(savings, offsets) / n_windows,
            ],
            axis=1,
        )
        return np.sign(stats) * np.sqrt(np.abs(stats))


def _compressed_lengths(windows: list[bytes], codes: np.ndarray) -> np.ndarray:
    content = _MARGIN + codes.tobytes() + _MARGIN
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dict_data=dictionary
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))
