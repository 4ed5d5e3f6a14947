"""Tests for approximate nearest neighbour search, checked against brute-force inner products."""

import math

import numpy as np
import pytest

from halfstar.llm.queries import embedding_neighbours
from halfstar.llm.search import neighbours
from halfstar.llm.search.neighbours import nearest_neighbours
from halfstar.llm.search.polytopes import PolytopeHasher, rotate
from tests.compare import assert_rows_equal
from tests.llm.corpus import SCHEMAS, documents, write_corpus


def _validate_and_compute_recall(
    results: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Assert that each query has `k` correctly ordered results with exact scores, and return the mean recall@k."""
    n_hits = 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        ranks, ids, actual_scores = zip(
            *sorted(row[1:] for row in results if row.query_id == query_id), strict=True
        )
        assert ranks == tuple(range(1, k + 1)) and list(ids) == sorted(
            set(ids), key=exact_ranking.index
        )
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        n_hits += len(set(ids).intersection(exact_ranking[:k]))
    return n_hits / k / len(query_ids)


def test_rotation_preserves_inner_products_and_single_round_is_hadamard_transform():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(7, 11))
    rotated = rotate(vectors, rng.choice([-1, 1], (3, 16)))
    assert rotated @ rotated.T == pytest.approx(vectors @ vectors.T, abs=1e-4)
    hadamard = np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]) / 2
    assert rotate(np.eye(4), np.ones((1, 4))) == pytest.approx(hadamard)


@pytest.mark.parametrize("bits", [3, 6, 9])
def test_multiprobe_starts_at_query_bucket_and_can_cover_all_buckets(bits):
    vectors = np.random.default_rng(0).normal(size=(50, 20))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hasher = PolytopeHasher(20, 1.0, bits, n_tables=2)
    assert (hasher.probes(vectors, 1) == hasher.buckets(vectors)).all()
    assert set(hasher.probes(vectors, 3)[0]) < set(hasher.probes(vectors, 5)[0])
    assert sorted(hasher.probes(vectors, 1 << bits)[0]) == list(range(2 << bits))


def test_recall_with_varying_norms_duplicates_and_skewed_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_SIDE", 200)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 24)) * rng.uniform(0.5, 1.5, (4000, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 0.01 * rng.normal(size=vectors[1::6].shape)
    results = embedding_neighbours(
        spark, write_corpus(tmp_path, embeddings=enumerate(vectors.tolist()))
    ).collect()
    assert _validate_and_compute_recall(results, vectors, range(0, 4000, 20), 20) >= 0.9


def test_multi_pass_search_matches_single_pass(spark, monkeypatch):
    vectors = np.random.default_rng(3).integers(-3, 4, (1500, 12)).astype(float)
    corpus_df = documents(spark, enumerate(vectors.tolist()), SCHEMAS["embeddings"])
    queries_df = corpus_df.filter("vec_id % 20 = 0")
    multi_pass_df = nearest_neighbours(queries_df, corpus_df, n_tables=4)
    monkeypatch.setattr(neighbours, "COPIES_PER_PASS", 1000)
    assert_rows_equal(
        multi_pass_df, nearest_neighbours(queries_df, corpus_df, n_tables=4).collect()
    )


def test_returns_k_neighbours_when_probed_buckets_are_sparse(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_BUCKET", 1)
    vectors = 1 + 0.001 * np.random.default_rng(2).normal(size=(200, 8))
    vectors[0] *= -1
    corpus_df = documents(spark, enumerate(vectors.tolist()), SCHEMAS["embeddings"])
    results = nearest_neighbours(
        corpus_df.filter("vec_id < 10"), corpus_df, k=3, recall=0.5, n_tables=1
    ).collect()
    assert _validate_and_compute_recall(results, vectors, range(10), 3) >= 0.5


def test_handles_invalid_vectors_ties_and_empty_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [1.0]),
        (3, [1.0]),
        (2, [1.0, 0.0]),
        (4, [-2.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    corpus_df = documents(
        spark, [*rows, *enumerate(invalid_vectors, 10)], SCHEMAS["embeddings"]
    )
    result_df = nearest_neighbours(
        corpus_df.filter("vec_id = 1 OR vec_id >= 10"), corpus_df
    )
    assert_rows_equal(result_df, [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, -2.0)])
    assert_rows_equal(nearest_neighbours(corpus_df, corpus_df.limit(0)), [])
    assert_rows_equal(nearest_neighbours(corpus_df.limit(0), corpus_df), [])
