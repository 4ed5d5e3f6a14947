"""Split a block of texts into deduplicated pre-tokens, so that each is merged or counted only once."""

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from halfstar.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_bytes,
)
from halfstar.llm.tokens.vocabulary import Vocabulary

_SPACE = ord(" ")
_ENDS_WHITE_SPACE = np.isin(
    range(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)
_CHUNK_BATCH_SIZE = 1 << 14


class Grouping(NamedTuple):
    """A ragged array of part indices: group i consists of `parts[bounds[i]:bounds[i + 1]]`."""

    parts: np.ndarray
    bounds: np.ndarray

    def totals(self, part_values: np.ndarray) -> np.ndarray:
        """Sum the values of the parts in each group."""
        return np.diff(sizes_to_offsets(part_values[self.parts])[self.bounds])

    def chained(self, part_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the lists of the parts in each group."""
        lists = part_lists.take(self.parts)
        return to_list_array(lists.values, lists.offsets.to_numpy()[self.bounds])


class Pretokens(NamedTuple):
    """Dictionary-encoded texts: each text maps to chunks split at spaces, and each distinct chunk to pre-tokens.

    Pre-token indices cover the vocabulary's special tokens first, followed by the distinct `words`.
    """

    words: pa.BinaryArray
    chunks: Grouping
    texts: Grouping


def pretokenize(texts: pa.Array, vocabulary: Vocabulary) -> Pretokens:
    """Normalize and split the texts. Chunks are deduplicated before the regular expressions are applied."""
    chunks, chunks_by_text = _distinct_chunks(texts)
    word_arrays = [pa.array(list(vocabulary.special_ids), pa.string())]
    sizes = []
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        chunk_pretokens = _split_chunks(
            chunks[start : start + _CHUNK_BATCH_SIZE].to_pylist(), vocabulary
        )
        word_arrays.append(
            pa.array(list(chain.from_iterable(chunk_pretokens)), pa.string())
        )
        sizes.extend(map(len, chunk_pretokens))
    encoded = pa.concat_arrays(word_arrays).dictionary_encode()
    n_special = len(vocabulary.special_ids)
    words_by_chunk = Grouping(
        encoded.indices.to_numpy()[n_special:], sizes_to_offsets(sizes)
    )
    return Pretokens(
        encoded.dictionary[n_special:].cast(pa.binary()), words_by_chunk, chunks_by_text
    )


def _distinct_chunks(texts: pa.Array) -> tuple[pa.StringArray, Grouping]:
    """Split texts before each space that does not follow whitespace, and deduplicate the chunks.

    This is safe because neither normalization nor pre-tokenization looks across such a boundary.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.append(data == _SPACE, True)
    is_boundary[1:] &= ~_ENDS_WHITE_SPACE[data]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, chunk_offsets).dictionary_encode()
    return encoded.dictionary.cast(pa.string()), Grouping(
        encoded.indices.to_numpy(), np.searchsorted(chunk_offsets, text_offsets)
    )


def _split_chunks(chunks: list[str], vocabulary: Vocabulary) -> list[list[str]]:
    """Return the pre-tokens of each chunk. Special tokens are matched before normalization and are never split."""
    chunk_pretokens = _split_words(chunks, vocabulary)
    joined = "".join(chunks)
    if special_tokens := sorted(
        (token for token in vocabulary.special_ids if token in joined),
        key=len,
        reverse=True,
    ):
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens))})"
        )
        for index, chunk in enumerate(chunks):
            if len(parts := special_pattern.split(chunk)) > 1:
                parts[::2], parts[1::2] = _split_words(parts[::2], vocabulary), [
                    [token] for token in parts[1::2]
                ]
                chunk_pretokens[index] = list(chain.from_iterable(parts))
    return chunk_pretokens


def _split_words(strings: list[str], vocabulary: Vocabulary) -> list[list[str]]:
    for normalize in vocabulary.normalizers:
        strings = list(map(normalize, strings))
    return list(map(regex.compile(vocabulary.word_pattern).findall, strings))
