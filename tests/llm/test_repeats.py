"""Tests for repeated substring removal, checked against a brute-force index of all sliding windows."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.repeats import windows
from halfstar.llm.repeats.factors import longest_previous_factors, suffix_array
from halfstar.llm.repeats.pieces import Cutter
from halfstar.llm.repeats.removal import cut_repeats, remove_repeated_substrings
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text


def _brute_force_repeated_spans(
    rows: list[tuple], window_size: int, keep_first: bool
) -> list[tuple]:
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in sorted(rows)}
    occurrences = defaultdict(list)
    removal_masks = {
        doc_id: np.zeros(len(data), bool) for doc_id, data in encoded_texts.items()
    }
    for doc_id, data in encoded_texts.items():
        for start in range(len(data) - window_size + 1):
            occurrences[data[start : start + window_size]].append((doc_id, start))
    for matches in occurrences.values():
        for doc_id, start in matches[keep_first:] if len(matches) > 1 else []:
            removal_masks[doc_id][start : start + window_size] = True
    return [
        (
            doc_id,
            len(data),
            np.flatnonzero(
                np.diff(removal_masks[doc_id], prepend=False, append=False)
            ).tolist(),
            np.frombuffer(data, np.uint8)[~removal_masks[doc_id]].tobytes(),
        )
        for doc_id, data in encoded_texts.items()
    ]


def _collect_repeated_spans(
    spark, rows: list[tuple], window_size: int, keep_first: bool
) -> list[tuple]:
    result = cut_repeats(
        documents(spark, rows), window_size, keep_first=keep_first
    ).collect()
    return [
        (
            row.doc_id,
            row.n_bytes,
            [offset for span in row.spans for offset in span],
            bytes(row.kept),
        )
        for row in result
    ]


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=60), st.integers(1, 8), st.integers(1, 4))
def test_longest_previous_factors_match_brute_force(text, depth, min_length):
    data = text.encode() + b"$" * depth
    positions, lcp = suffix_array(
        np.frombuffer(data, np.uint8), np.arange(len(text)), depth
    )
    prefixes = [data[start : start + depth] for start in range(len(text))]
    assert [prefixes[start] for start in positions] == sorted(prefixes)
    for start, factor in zip(
        positions, longest_previous_factors(positions, lcp, min_length), strict=True
    ):
        longest = max(
            (
                len(os.path.commonprefix([prefixes[start], other]))
                for other in prefixes[:start]
            ),
            default=0,
        )
        assert factor == (longest if longest >= min_length else 0)


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=50), min_size=1, max_size=4), st.integers(0, 7))
def test_chunks_cover_each_window_once_and_equal_windows_share_anchor(texts, slack):
    zeros = pa.array([0] * len(texts), pa.int32())
    batch = pa.record_batch(
        {
            "doc_id": range(len(texts)),
            "text_hash": zeros,
            "origin": zeros,
            "bytes": texts,
        }
    )
    seen, anchors = [], defaultdict(set)
    for chunk in (
        row
        for chunk_batch in Cutter(8, slack).pieces(iter([batch]))
        for row in chunk_batch.to_pylist()
    ):
        starts = range(chunk["start"], chunk["start"] + chunk["n_windows"])
        chunk_windows = [texts[chunk["doc_id"]][start : start + 8] for start in starts]
        assert len(chunk_windows) <= slack + 1 and (
            chunk["may_overlap"] or len(set(chunk_windows)) == len(chunk_windows)
        )
        seen += [(chunk["doc_id"], start) for start in starts]
        for window in chunk_windows:
            anchors[window].add(chunk["anchor"])
    assert seen == [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - 7)
    ]
    assert all(len(window_anchors) == 1 for window_anchors in anchors.values())


@pytest.mark.parametrize("keep_first", [True, False])
def test_removed_spans_match_brute_force_on_edge_cases(spark, keep_first):
    passage = generate_text("passage", 70)
    digits = "".join(random.Random(0).choices("0123456789", k=399))
    texts = [
        *(
            f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}"
            for n in range(1, 12)
        ),
        *[generate_text("copy")] * 3,
        *[
            f"a{digits[:200]}b",
            f"c{digits[:200]}d",
            f"e{digits[200:]}f",
            f"g{digits[200:]}h",
        ],
        *[
            generate_text("halves")[:150],
            generate_text("halves")[150:300],
            generate_text("halves"),
        ],
        *[
            "x" * 200,
            "y" * 201,
            "abc" * 3000,
            "é" * 150,
            f"{generate_text('self')}\n{generate_text('self')}",
            None,
            "",
            "short",
        ],
        f"{generate_text('long', 15_000)} {passage} {generate_text('long', 500)}",
    ]
    rows = list(
        zip(random.Random(1).sample(range(-50, 50), len(texts)), texts, strict=True)
    )
    assert_rows_equal(
        _collect_repeated_spans(spark, rows, 200, keep_first),
        _brute_force_repeated_spans(rows, 200, keep_first),
    )


@pytest.mark.usefixtures("as_if_large")
def test_splitting_skewed_anchors_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(windows, "PIECES_PER_ARRAY", 6)
    rng = random.Random(2)
    passage = generate_text("passage", 10)
    rows = [
        (n, "".join([*rng.choices("abc", k=20), passage, *rng.choices("abc", k=20)]))
        for n in range(40)
    ]
    assert_rows_equal(
        _collect_repeated_spans(spark, rows, 40, True),
        _brute_force_repeated_spans(rows, 40, True),
    )


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_text("passage")
    unrelated_text = generate_text("lone", 12_000)
    # In UTF-8, é and © share their last byte and é and è share their first, so the match starts and ends mid-character.
    rows = [
        (1, f"é{passage}é"),
        (2, f"©{passage}è"),
        (None, passage),
        (3, unrelated_text),
        (3, unrelated_text),
        (4, None),
        (4, ""),
    ]
    docs_df = documents(spark, rows)
    result_df = remove_repeated_substrings(docs_df)
    assert (
        result_df.columns == docs_df.columns and result_df.first()["spans"] == "extra"
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"), [rows[0], (2, "©è"), (None, ""), *rows[3:]]
    )


def test_empty_input_returns_empty_result(spark):
    assert_rows_equal(cut_repeats(documents(spark, [])), [])
