"""Tests for top-k recommendations. Shortlist results must exactly match brute-force scoring of all user-item pairs."""

import math
import random

import pytest
from halfstar.operators.recommendation.measures import compute_ranking_metrics
from halfstar.operators.recommendation.shortlists import (
    build_shortlists,
    compute_band_depths,
    get_top_unrated_items,
)
from tests.build import create_df
from tests.compare import assert_rows_equal
from tests.costs import rows_shuffled

PAIRS_SCHEMA = "user_id bigint, item_id bigint"
USERS_SCHEMA = "user_id bigint, n_ratings bigint, mean_rating double"
ITEMS_SCHEMA = "list_name string, item_id bigint, deviation double, factor double"
USER_MEANS = [
    1.0,
    1 + 1e-10,
    1 + 1e-7,
    1.0005,
    1.001,
    1.2,
    2.0,
    2.9,
    3.5,
    4.25,
    4.9995,
    5 - 1e-7,
    5 - 1e-10,
    5.0,
]

# Samplers for an item's (deviation, factor). Each one produces a separate recommendation list.
CATALOGS = {
    "spread": lambda rng: (rng.uniform(-1, 1), rng.uniform(0.4, 1)),
    "few values": lambda rng: (
        rng.choice([-1, -0.5, 0, 0.5, 1]),
        rng.choice([0.5, 0.8, 1]),
    ),
    "near ties": lambda rng: (0.5 + rng.randrange(9) * 1.37e-10, 1.0),
    "crossing": lambda rng: (deviation := rng.uniform(0, 1), 1 - 0.4 * deviation),
    "floored": lambda rng: (rng.uniform(-1, 0.1), rng.uniform(0.15, 0.45)),
    "some unseen": lambda rng: (
        3.6 if rng.random() < 0.02 else rng.uniform(-1, 1),
        1.0,
    ),
}


def _reference_ranking(
    items: list[tuple], list_name: str, mean: float
) -> list[tuple[int, float]]:
    scored = [
        (
            item,
            max(
                1.0,
                factor * (mean + deviation * (5 - mean if deviation > 0 else mean - 1)),
            ),
        )
        for name, item, deviation, factor in items
        if name == list_name
    ]
    return sorted(scored, key=lambda entry: (-round(entry[1], 9), entry[0]))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("k", "most_rated"), [(5, 400), (1, 7), (20, 40)])
def test_shortlists_match_brute_force(spark, k, most_rated):
    rng = random.Random(k)
    item_ids = rng.sample(range(-1000, 1000), 400)
    items = [
        (name, item, *map(float, sampler(rng)))
        for name, sampler in CATALOGS.items()
        for item in item_ids
    ]
    users, rated, expected = [], [], []
    for mean in USER_MEANS:
        rankings = {name: _reference_ranking(items, name, mean) for name in CATALOGS}
        # Worst case: users who have already rated exactly the top-ranked items of a list.
        for ranking in rankings.values():
            for n_ratings in {
                0,
                3,
                rng.randrange(most_rated),
                most_rated - 2,
                most_rated,
            }:
                user, rated_items = len(users), {
                    item for item, _ in ranking[:n_ratings]
                }
                users.append((user, n_ratings, mean))
                rated += [(user, item) for item in rated_items]
                for name, entries in rankings.items():
                    top_k = [entry for entry in entries if entry[0] not in rated_items][
                        :k
                    ]
                    expected += [
                        (name, user, rank, *entry)
                        for rank, entry in enumerate(top_k, 1)
                    ]
    users = create_df(spark, users, USERS_SCHEMA)
    shortlists = build_shortlists(
        create_df(spark, items, ITEMS_SCHEMA), compute_band_depths(users, k)
    )
    assert_rows_equal(
        get_top_unrated_items(
            shortlists, list(CATALOGS), users, create_df(spark, rated, PAIRS_SCHEMA), k
        ),
        expected,
    )


def test_first_tier_size_is_bounded_for_large_catalog_with_ties(spark):
    columns = [
        "'plain' AS list_name",
        "id AS item_id",
        "id % 3 - 1D AS deviation",
        "1D AS factor",
    ]
    items = spark.range(20_000).selectExpr(*columns)
    users = create_df(
        spark,
        [(user, 3, mean) for user, mean in enumerate([*USER_MEANS, 3.2, 4.7])],
        USERS_SCHEMA,
    )
    sizes = (
        build_shortlists(items, compute_band_depths(users, 5)).groupBy("band").count()
    )
    assert max(size for _, size in sizes.collect()) <= 16


def test_ranking_metrics_include_users_without_recommendations(spark):
    schema = "list_name string, user_id bigint, rank int, item_id bigint"
    ranked = create_df(spark, [("plain", 1, 1, 10), ("plain", 1, 3, 11)], schema)
    relevant = create_df(spark, [(1, 11), (1, 12), (2, 10)], PAIRS_SCHEMA)
    ndcg = 0.5 / (1 + 1 / math.log2(3))
    assert_rows_equal(
        compute_ranking_metrics(ranked, relevant),
        [("plain", 2, 1, 0.1, 0.25, ndcg / 2), ("popular", 2, 0, 0.0, 0.0, 0.0)],
    )


def _build_shortlists_by_id(spark):
    items = create_df(
        spark,
        [("plain", item, 0.9 - item / 100, 1.0) for item in range(40)],
        ITEMS_SCHEMA,
    )
    return build_shortlists(
        items, compute_band_depths(create_df(spark, [(0, 40, 3.2)], USERS_SCHEMA), 1)
    )


@pytest.mark.usefixtures("as_if_large")
def test_candidates_are_pruned_before_shuffle(spark):
    users = spark.range(2000).selectExpr(
        "id AS user_id", "1L AS n_ratings", "3.2D AS mean_rating"
    )
    shortlists = _build_shortlists_by_id(spark)
    rated = users.selectExpr("user_id", "user_id % 2 AS item_id")
    with rows_shuffled(spark) as shuffled:
        recommendations = get_top_unrated_items(
            shortlists, ["plain"], users, rated, 1
        ).collect()
    assert sorted((row.user_id, row.item_id) for row in recommendations) == [
        (user, 1 - user % 2) for user in range(2000)
    ]
    assert shuffled() < 12 * 2000


def test_rated_items_are_excluded_for_heavy_users(spark):
    users = create_df(spark, [(1, 2, 3.2), (2, 100_000, 3.2)], USERS_SCHEMA)
    rated = create_df(
        spark, [(1, 0), (1, 2), *((2, item) for item in range(20))], PAIRS_SCHEMA
    )
    recommendations = get_top_unrated_items(
        _build_shortlists_by_id(spark), ["plain"], users, rated, 2
    )
    assert_rows_equal(
        recommendations.select("user_id", "rank", "item_id"),
        [(1, 1, 1), (1, 2, 3), (2, 1, 20), (2, 2, 21)],
    )
