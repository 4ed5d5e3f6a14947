"""Tests for near-duplicate clustering, checked against brute-force all-pairs similarity."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from halfstar.llm.arrays import mix64
from halfstar.llm.near_duplicates import links
from halfstar.llm.near_duplicates.classes import (
    drop_near_duplicates,
    find_duplicate_classes,
)
from halfstar.llm.near_duplicates.darts import EMPTY, dart_signatures
from halfstar.llm.near_duplicates.sketches import SimilarityConfig
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, replace_words, plain_words, generate_text


def _brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    def count_shingles(text: str | None) -> Counter:
        words = plain_words(text)
        return Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        )

    shingles, labels = [count_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        intersection_size = (shingles[i] & shingles[j]).total()
        union_size = (shingles[i] | shingles[j]).total()
        if (rows[i][1] or "") == (
            rows[j][1] or ""
        ) or 5 * intersection_size >= 4 * union_size > 0:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    members = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label
        ]
        for label in labels
    }
    min_ids = {
        label: min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for label, ids in members.items()
    }
    return [
        (row[0], min_ids[label], len(members[label]))
        for row, label in zip(rows, labels, strict=True)
    ]


def _build_corpus() -> list[tuple]:
    base = generate_text("base", 200)
    passage = generate_text("passage", 150)
    numbered_words = [f"w{n}" for n in range(104)]
    edit_chain = [generate_text("chain", 200)]
    for step in range(12):
        edit_chain.append(replace_words(edit_chain[-1], step, 3))
    texts = [
        *(replace_words(base, n, n % 8) for n in range(60)),
        *edit_chain,
        *(f"{passage} {generate_text(n, 40)}" for n in range(30)),
        # These share LSH buckets with other texts containing the passage, but each is similar only to its original.
        *(
            f"{passage} {replace_words(generate_text(n, 40), 'twin', 3)}"
            for n in range(0, 30, 3)
        ),
        *(" ".join(numbered_words[:length]) for length in (104, 84, 67)),
        *["round and round we go " * repeats for repeats in (40, 36, 10)],
        *[None, "", "", "?!", "?!", "!?", "Two words", "two, WORDS", "two words more"],
        generate_text("long", 20_000),
        replace_words(generate_text("long", 20_000), 0, 100),
    ]
    return [
        *enumerate(texts, -5),
        (0, texts[5]),
        (None, base),
        (None, generate_text("nameless")),
        (7, generate_text("namesake")),
    ]


@pytest.mark.parametrize(
    "weights",
    [([1, 1, 0], [0, 1, 1]), ([9, 1, 0], [3, 1, 2]), ([0.2, 0.5, 0.1], [0.3, 0.25, 0])],
)
def test_signature_match_rate_approximates_weighted_jaccard(weights):
    weights = np.array(weights)
    set_ids, elements = np.nonzero(weights)
    sig_a, sig_b, empty_sig = dart_signatures(
        set_ids,
        mix64(elements.astype(np.uint64) + 1),
        weights[set_ids, elements],
        3,
        8192,
    )
    assert (sig_a == sig_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.02
    )
    assert (sig_a != EMPTY).all() and (empty_sig == EMPTY).all()


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_TEXTS", 8)
    assert_rows_equal(
        find_duplicate_classes(documents(spark, _build_corpus())),
        _brute_force_clusters(_build_corpus()),
    )


def test_finds_edges_between_non_pivot_nodes(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_TEXTS", 2)
    # All nodes share one bucket, but the only similar pairs are (n, n + 10).
    rows = [
        (n, [*range(5), *range(100 * (n % 10 + 1), 100 * (n % 10 + 1) + 20), -n])
        for n in range(1, 20)
    ]
    shingles_df = spark.createDataFrame(rows, "node bigint, shingles array<bigint>")
    members_df = shingles_df.selectExpr("node", "0L AS bucket", "19L AS n_members")
    labels_df = spark.range(0).selectExpr("id AS node", "id AS label")
    edges = links.find_cross_component_edges(
        members_df, shingles_df, labels_df, 0.8
    ).collect()
    assert sorted(map(sorted, edges)) == [[n, n + 10] for n in range(1, 10)]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base = generate_text("base", 200)
    other = generate_text("other")
    rows = [
        (None, base),
        (3, replace_words(base, 1, 1)),
        (4, base),
        (5, other),
        (5, other),
        (6, None),
        (7, ""),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and deduplicated_df.first()["row"] == "extra"
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], (5, other), (6, None), (None, "x")],
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows_equal(find_duplicate_classes(documents(spark, [])), [])


def test_config_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
