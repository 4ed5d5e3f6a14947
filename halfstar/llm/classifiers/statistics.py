"""Language-agnostic document features that separate prose from low-quality text, transformed to be roughly normal."""

import unicodedata

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import run_offsets, spread
from halfstar.llm.words import (
    RaggedHashes,
    code_points,
    join_texts,
    hash_shingles,
    build_char_lookup,
    hash_words,
)

_CHAR_CLASSES = (
    "lower_case",
    "upper_case",
    "digits",
    "spaces",
    "line_ends",
    "sentence_marks",
    "clause_marks",
    "symbols",
)
_LOWER, _UPPER, _DIGIT, _SPACE, _LINE_END, _SENTENCE_MARK, _CLAUSE_MARK, _SYMBOL = (
    range(len(_CHAR_CLASSES))
)
FEATURE_NAMES = (
    "length",
    "word_length",
    *_CHAR_CLASSES[1:],
    "repeated_words",
    "top_word",
    "repeated_phrases",
    "top_phrase",
)


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` per text: two log-scaled lengths, then arcsine-transformed ratios."""
    char_counts = _character_counts(texts)
    words = hash_words(texts)
    n_words = np.diff(words.bounds)[:, None]
    lengths = np.hstack(
        [
            n_words,
            char_counts[:, :_SPACE].sum(axis=1, keepdims=True) / np.maximum(n_words, 1),
        ]
    )
    char_ratios = char_counts[:, 1:] / char_counts.sum(axis=1, keepdims=True)
    repeat_ratios = np.hstack(
        [_count_repeats(words), _count_repeats(hash_shingles(words, 3))]
    ) / np.maximum(n_words, 1)
    return np.hstack(
        [np.log1p(lengths), np.arcsin(np.sqrt(np.hstack([char_ratios, repeat_ratios])))]
    )


def _character_counts(texts: pa.Array) -> np.ndarray:
    """Count each text's characters by character class, including one extra leading space."""
    joined, offsets = join_texts(texts)
    char_classes = np.concatenate(
        [
            build_char_lookup(points, _classify_character, np.uint8)[points[:-1]]
            for _, points in code_points(joined)
        ]
    )
    return np.array(
        [
            np.bincount(text_classes, minlength=len(_CHAR_CLASSES))
            for text_classes in np.split(char_classes, offsets[1:-1])
        ]
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LMN":
        return _DIGIT if category[0] == "N" else _UPPER if category == "Lu" else _LOWER
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    if character in ".?。":
        return _SENTENCE_MARK
    return (
        _CLAUSE_MARK
        if character in ",;:'\"、，" or category in ("Pd", "Pi", "Pf")
        else _SYMBOL
    )


def _count_repeats(ngrams: RaggedHashes) -> np.ndarray:
    """Count repeats per text, excluding first occurrences: across all n-grams, and for the most frequent one."""
    n_texts = len(ngrams.bounds) - 1
    text_indices, _ = spread(np.diff(ngrams.bounds))
    offsets = run_offsets(
        np.concatenate([np.sort(hashes) for hashes in ngrams.each()])
        + text_indices.astype(np.uint64)
    )
    repeats = np.diff(offsets) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_indices[offsets[:-1]], repeats)
    return np.stack(
        [np.bincount(text_indices[offsets[:-1]], repeats, n_texts), max_repeats], axis=1
    )
