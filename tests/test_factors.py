"""Tests for latent factor models, using holdout accuracy and brute-force scoring of the learned factors."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from halfstar.operators.factors import queries
from halfstar.sources.datasets import load
from tests.build import read_valid_ratings
from tests.costs import rows_shuffled

USER_ITEM_KEY = ["user_id", "item_id"]


def _mae_gain_over_global_mean(predictions: pd.DataFrame, data_dir: str) -> float:
    assert predictions.prediction.between(1, 5).all()
    global_mean_mae = (
        (predictions.rating - read_valid_ratings(data_dir).rating.mean()).abs().mean()
    )
    return (
        1 - (predictions.rating - predictions.prediction).abs().mean() / global_mean_mae
    )


def _reference_top_k(
    scores: pd.DataFrame, rated_pairs: set[tuple[int, int]], k: int
) -> list[tuple]:
    """Return (user_id, rank, item_id, score) for each user's top k unrated items in a user-item score matrix."""
    rows = []
    for user, user_scores in scores.iterrows():
        unrated = [
            (item, score)
            for item, score in user_scores.items()
            if (user, item) not in rated_pairs
        ]
        top_items = sorted(unrated, key=lambda entry: (-entry[1], entry[0]))[:k]
        rows += [(user, rank, *entry) for rank, entry in enumerate(top_items, 1)]
    return rows


def _generate_polarized_ratings(n_users: int = 60, n_items: int = 20) -> list[tuple]:
    """Generate ratings of 5 where user and item IDs have the same parity, else 1. Leave a fifth of pairs unrated."""
    pairs = [
        (user, item)
        for user in range(n_users)
        for item in range(n_items)
        if (user + 2 * item) % 5
    ]
    return [(user, item, 5.0 if user % 2 == item % 2 else 1.0) for user, item in pairs]


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_implicit_recommendations_are_personalized_and_comparable_to_popularity_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    recommendations = (
        queries.implicit_feedback_recommendations(spark, data_dir)
        .toPandas()
        .sort_values("rank")
    )
    interactions = read_valid_ratings(data_dir)[USER_ITEM_KEY].drop_duplicates()
    holdout_pairs = set(
        load(spark, data_dir, "holdout_ratings").select(*USER_ITEM_KEY).collect()
    )
    items_by_popularity = interactions.item_id.value_counts().index
    baseline_hits = 0
    for user, items in interactions.groupby("user_id").item_id.agg(set).items():
        unrated = [
            item for item in items_by_popularity[: len(items) + 5] if item not in items
        ]
        baseline_hits += sum((user, item) in holdout_pairs for item in unrated[:5])
    assert (
        len(recommendations) == 5 * interactions.user_id.nunique()
        and recommendations.merge(interactions).empty
    )
    assert list(recommendations.is_hit) == [
        pair in holdout_pairs
        for pair in zip(recommendations.user_id, recommendations.item_id)
    ]
    assert recommendations.is_hit.sum() >= 0.6 * baseline_hits
    top_item_pairs = set(
        recommendations.groupby("user_id").item_id.agg(
            lambda items: tuple(items.iloc[:2])
        )
    )
    assert any(pair[::-1] in top_item_pairs for pair in top_item_pairs)


def _measure_shuffle_rows_per_user_iteration(spark, job) -> float:
    """Return rows shuffled per user by one extra iteration of `job(ratings, n_iterations)` on many users and few items."""
    ratings = spark.range(9000).selectExpr(
        "id DIV 3 AS user_id", "id % 23 AS item_id", "1D + id % 4 AS rating"
    )
    shuffle_row_counts = []
    for n_iterations in (0, 1):
        with rows_shuffled(spark) as get_rows_shuffled:
            assert job(ratings, n_iterations).collect()
        shuffle_row_counts.append(get_rows_shuffled())
    return (shuffle_row_counts[1] - shuffle_row_counts[0]) / 3000


def _generate_sparse_ratings(
    spark, n_users: int = 2000, ratings_per_user: int = 20, n_items: int = 200
):
    key_exprs = [
        f"id % {n_users} AS user_id",
        f"pmod(xxhash64(id), {n_items}) AS item_id",
    ]
    return spark.range(n_users * ratings_per_user).selectExpr(
        *key_exprs, "double(1 + pmod(hash(id), 5)) AS rating"
    )
