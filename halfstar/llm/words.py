"""Case-insensitive 64-bit word hashing. A word is a run of Unicode letters, digits and marks."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    rolling_hash,
    spread,
)

_PIECE_CHARS = 1 << 16


class RaggedHashes(NamedTuple):
    """Hashes of multiple texts in a flat array: text i has `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Return one array of hashes per text."""
        return np.split(self.hashes, self.bounds[1:])[:-1]


def hash_words(texts: pa.Array) -> RaggedHashes:
    """Return the word hashes of each text, in order."""
    hashes, offsets = hash_word_prefixes(texts, (None,))
    return RaggedHashes(hashes[:, 0], offsets)


def hash_word_prefixes(
    texts: pa.Array, prefix_lengths: tuple[int | None, ...]
) -> RaggedHashes:
    """Return prefix hashes with one row per word and one column per prefix length. None hashes the whole word."""
    joined, offsets = join_texts(texts)
    hashes, positions = [], []
    for offset, char_codes in code_points(joined):
        char_hashes = mix64(build_char_lookup(char_codes, _normalize_char, np.uint64))[
            char_codes
        ]
        boundaries = np.flatnonzero(np.diff(char_hashes != 0))
        before_starts, word_ends = boundaries[::2], boundaries[1::2]
        prefix_sums = np.cumsum(char_hashes * _powers(GOLDEN_RATIO_64, len(char_codes)))
        inverse_powers = _powers(pow(GOLDEN_RATIO_64, -1, 1 << 64), len(char_codes))[
            before_starts
        ]
        prefix_ends = [
            (
                word_ends
                if length is None
                else np.minimum(word_ends, before_starts + length)
            )
            for length in prefix_lengths
        ]
        hashes.append(
            np.stack(
                [
                    mix64(
                        (prefix_sums[end] - prefix_sums[before_starts]) * inverse_powers
                    )
                    for end in prefix_ends
                ],
                axis=1,
            )
        )
        positions.append(before_starts + offset)
    return RaggedHashes(
        np.concatenate(hashes), np.searchsorted(np.concatenate(positions), offsets)
    )


def hash_shingles(words: RaggedHashes, width: int) -> RaggedHashes:
    """Hash each shingle of `width` words. A shorter text yields one shingle, and a text without words yields none."""
    word_counts = np.diff(words.bounds)
    pad_sizes = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], pad_sizes), 0)
    shingle_counts = np.maximum(word_counts + pad_sizes - width + 1, 0)
    text_indices, positions = spread(shingle_counts)
    return RaggedHashes(
        rolling_hash(padded, width)[
            sizes_to_offsets(word_counts + pad_sizes)[text_indices] + positions
        ],
        sizes_to_offsets(shingle_counts),
    )


def join_texts(texts: pa.Array) -> tuple[str, np.ndarray]:
    """Join texts with a space before, between and after them, and return the string and the offsets of those spaces."""
    strings = texts.to_pylist()
    return f" {' '.join(strings)} ", sizes_to_offsets(
        [len(string) + 1 for string in strings]
    )


def code_points(joined: str) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (offset, code points) for short chunks of the joined texts. Consecutive chunks overlap by one space."""
    start, last_index = 0, len(joined) - 1
    while start < last_index:
        stop = joined.find(" ", min(start + _PIECE_CHARS, last_index))
        yield start, np.frombuffer(
            joined[start : stop + 1].encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        start = stop


def build_char_lookup(
    char_codes: np.ndarray, char_fn: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Build a lookup table of `char_fn` results by code point, populated only for the characters in `char_codes`."""
    distinct_codes = np.flatnonzero(np.bincount(char_codes))
    table = np.zeros(distinct_codes[-1] + 1, dtype)
    table[distinct_codes] = [
        char_fn(chr(code_point)) for code_point in distinct_codes.tolist()
    ]
    return table


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
