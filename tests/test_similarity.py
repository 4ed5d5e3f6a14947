"""Tests for approximate nearest neighbours, checked against exact cosine similarities from dense matrix products."""

import numpy as np
import pandas as pd
import pytest
from halfstar.operators.similarity.neighbours import find_approx_neighbours
from halfstar.operators.similarity.queries import approx_taste_neighbours
from halfstar.sources.datasets import load, load_train
from tests.build import read_valid_ratings
from tests.compare import assert_rows_equal
from tests.costs import bytes_shuffled


def _build_user_item_matrix(data_dir: str) -> pd.DataFrame:
    """Return the user-item matrix of normalized rating deviations, with NaN for unrated items."""
    ratings = read_valid_ratings(data_dir)
    means = ratings.groupby("user_id").rating.mean()
    deviations = ratings.pivot_table("rating", "user_id", "item_id").sub(means, axis=0)
    normalized = deviations.div(5 - means, axis=0).where(
        deviations > 0, deviations.div(means - 1, axis=0)
    )
    return normalized.mask(deviations == 0, 0.0)


def _compute_cosine_similarities(vectors: pd.DataFrame) -> pd.DataFrame:
    unit_vectors = vectors.div(np.sqrt((vectors**2).sum(axis=1)), axis=0).fillna(0)
    return (
        (unit_vectors @ unit_vectors.T)
        .round(9)
        .mask(np.eye(len(unit_vectors), dtype=bool), 0.0)
    )


def _validate_and_compute_similarity_ratio(
    neighbours: pd.DataFrame, data_dir: str, min_items: int
) -> float:
    """Validate the neighbour lists and return their total similarity as a fraction of the exact top-5 total."""
    user_vectors = _build_user_item_matrix(data_dir)
    similarities = _compute_cosine_similarities(
        user_vectors[user_vectors.count(axis=1) >= min_items]
    )
    for user, matches in neighbours.sort_values("rank").groupby("user_id"):
        assert (
            list(matches["rank"]) == list(range(1, len(matches) + 1))
            and len(matches) <= 5
        )
        assert (
            matches.neighbour_id.is_unique
            and matches.similarity.is_monotonic_decreasing
            and matches.similarity.min() > 0
        )
        assert list(matches.similarity) == pytest.approx(
            list(similarities.loc[user, matches.neighbour_id]), abs=2e-9
        )
    return (
        neighbours.similarity.sum() / np.sort(similarities.clip(lower=0))[:, -5:].sum()
    )


def test_approx_neighbours_are_close_to_exact(spark, medium_dir):
    assert (
        _validate_and_compute_similarity_ratio(
            approx_taste_neighbours(spark, medium_dir).toPandas(), medium_dir, 20
        )
        > 0.99
    )


def test_approx_neighbours_remain_accurate_with_small_groups(spark, medium_dir):
    neighbours = find_approx_neighbours(load_train(spark, medium_dir), group_size=32)
    assert (
        _validate_and_compute_similarity_ratio(neighbours.toPandas(), medium_dir, 20)
        > 0.8
    )


@pytest.mark.usefixtures("as_if_large")
def test_chunking_vectors_and_groups_preserves_accuracy(spark, awkward_dir):
    neighbours = find_approx_neighbours(
        load_train(spark, awkward_dir),
        min_items=3,
        vector_length=4,
        ratings_per_task=400,
    )
    assert _validate_and_compute_similarity_ratio(
        neighbours.toPandas(), awkward_dir, 3
    ) == pytest.approx(1)


@pytest.mark.parametrize("n_movies", [4098, 40_000])
def test_neighbour_search_uses_all_ratings_of_heavy_user(spark, n_movies):
    heavy_user_ratings = spark.range(n_movies).selectExpr(
        "-1L AS user_id", "id AS item_id", "if(id % 2 = 0, 5D, 1D) AS rating"
    )
    # Each of these 200 users shares one liked movie with the heavy user and has no overlap with any other user.
    other_ratings = spark.range(4000).selectExpr(
        "id DIV 20", "if(id % 20 = 0, id, -id)", "if(id % 2 = 0, 5D, 1D)"
    )
    neighbours = find_approx_neighbours(
        heavy_user_ratings.union(other_ratings)
    ).toPandas()
    assert len(neighbours) == 205 and list(neighbours.similarity) == pytest.approx(
        [(20 * n_movies) ** -0.5] * 205, abs=1e-9
    )


def test_returns_no_neighbours_for_empty_input(spark, empty_dir):
    assert_rows_equal(approx_taste_neighbours(spark, empty_dir), [])


def _generate_sparse_ratings(spark, n_users: int, ratings_per_user: int, n_movies: int):
    key_exprs = [
        f"id % {n_users} AS user_id",
        f"pmod(xxhash64(id), {n_movies}) AS item_id",
    ]
    return spark.range(n_users * ratings_per_user).selectExpr(
        *key_exprs, "double(1 + pmod(hash(id), 5)) AS rating"
    )


@pytest.mark.usefixtures("as_if_large")
def test_shuffle_bytes_per_rating_are_bounded_for_each_ordering(spark):
    ratings = _generate_sparse_ratings(spark, 100, 400, 20_000)
    shuffle_bytes = []
    for n_orders in (1, 5):
        with bytes_shuffled(spark) as shuffled:
            assert (
                find_approx_neighbours(
                    ratings, n_orders=n_orders, group_size=10
                ).count()
                > 0
            )
        shuffle_bytes.append(shuffled())
    assert (shuffle_bytes[1] - shuffle_bytes[0]) / (4 * 40_000) < 6
