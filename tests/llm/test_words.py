"""Tests for array helpers and word hashing against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.arrays import bounded_slices, rolling_hash, rolling_min
from halfstar.llm.words import hash_shingles, hash_word_prefixes, hash_words
from tests.llm.corpus import plain_words, generate_text


def _assert_hashes_preserve_equality(hashes: list[int], values: list) -> None:
    """Assert that two hashes are equal if and only if their input values are equal."""
    assert (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(st.text("abAB éÉ中1.,\n😀", max_size=30), min_size=1, max_size=5))
def test_word_and_shingle_hashes_preserve_equality(texts):
    hashed_words = hash_words(pa.array(texts))
    expected_words = list(map(plain_words, texts))
    assert list(map(len, hashed_words.each())) == list(map(len, expected_words))
    _assert_hashes_preserve_equality(
        hashed_words.hashes.tolist(),
        [word for words in expected_words for word in words],
    )
    shingles = [
        tuple(words[i : i + 3])
        for words in expected_words
        if words
        for i in range(max(len(words) - 2, 1))
    ]
    _assert_hashes_preserve_equality(
        hash_shingles(hashed_words, 3).hashes.tolist(), shingles
    )


def test_long_text_hashes_are_consistent_across_chunk_boundaries():
    text = generate_text(1, 2000) * 20
    _assert_hashes_preserve_equality(
        hash_words(pa.array([text])).hashes.tolist(), plain_words(text)
    )


def test_words_with_same_prefix_share_prefix_hash():
    prefix_hashes, word_hashes = hash_word_prefixes(
        pa.array(["Walking walked wal"]), (4, None)
    ).hashes.T
    assert (
        prefix_hashes[0] == prefix_hashes[1] != prefix_hashes[2]
        and word_hashes[0] != word_hashes[1]
        and prefix_hashes[2] == word_hashes[2]
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_rolling_min_and_hash_match_reference(values, window_size):
    windows = [
        tuple(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert rolling_min(np.array(values), window_size).tolist() == list(
        map(min, windows)
    )
    _assert_hashes_preserve_equality(
        rolling_hash(np.array(values, np.uint64), window_size).tolist(), windows
    )


def test_bounded_slices_never_split_an_element():
    assert list(bounded_slices(np.array([4, 4, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert list(bounded_slices(np.array([], int), 10)) == []
