"""Tests for graph algorithms against pure Python reference implementations."""

from collections import Counter, defaultdict

import pytest

from halfstar.operators.graph import queries
from halfstar.operators.graph.components import connected_components
from halfstar.operators.graph.core import find_k_core
from halfstar.operators.graph.walk import random_walk_with_restart
from halfstar.session import settings
from halfstar.sources.queries import delivered_ratings, sheet_ratings
from tests.build import create_df, read_valid_ratings
from tests.compare import assert_rows_equal
from tests.costs import track_rows_scanned


def _load_edges(data_dir: str) -> set[tuple[int, int]]:
    return {
        (user, item)
        for user, item, _ in read_valid_ratings(data_dir).itertuples(index=False)
    }


def _build_path_graph(length: int) -> set[tuple[int, int]]:
    """Build a path where consecutive users share one item. IDs are non-sequential and overlap between users and items."""
    ids = [i * 37 % 1009 for i in range(length + 1)]
    return {(ids[i], ids[i + offset]) for i in range(length) for offset in (0, 1)}


def _reference_connected_components(edges: set[tuple[int, int]]) -> list[tuple]:
    components: list[set] = []
    for user, item in edges:
        endpoints = {("user", user), ("item", item)}
        overlapping = [component for component in components if component & endpoints]
        components = [
            component for component in components if not component & endpoints
        ] + [endpoints.union(*overlapping)]
    rows = []
    for component in components:
        users = [node_id for node_type, node_id in component if node_type == "user"]
        rows += [
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        ]
    return rows


def _reference_k_core(
    edges: set[tuple[int, int]], min_items: int, min_users: int
) -> list[tuple]:
    user_degrees = Counter(user for user, _ in edges)
    item_degrees = Counter(item for _, item in edges)
    remaining_edges = {
        (user, item)
        for user, item in edges
        if user_degrees[user] >= min_items and item_degrees[item] >= min_users
    }
    if remaining_edges != edges:
        return _reference_k_core(remaining_edges, min_items, min_users)
    return [("user", *entry) for entry in user_degrees.items()] + [
        ("item", *entry) for entry in item_degrees.items()
    ]


def _reference_random_walk(
    edges: set[tuple[int, int]], seed_items: set[int], steps: int
) -> list[tuple]:
    user_degrees = Counter(user for user, _ in edges)
    item_degrees = Counter(item for _, item in edges)
    seed_items &= set(item_degrees)
    item_masses = restart_masses = {item: 1 / len(seed_items) for item in seed_items}
    for _ in range(steps):
        user_masses = defaultdict(float)
        for user, item in edges:
            user_masses[user] += item_masses.get(item, 0) / item_degrees[item]
        item_masses = defaultdict(
            float, {item: 0.15 * mass for item, mass in restart_masses.items()}
        )
        for user, item in edges:
            item_masses[item] += 0.85 * user_masses[user] / user_degrees[user]
    return [
        (item, item in seed_items, mass)
        for item, mass in item_masses.items()
        if mass > 0
    ]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_connected_components_and_k_core_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows_equal(
        queries.rating_graph_components(spark, data_dir),
        _reference_connected_components(_load_edges(data_dir)),
    )
    assert_rows_equal(
        queries.dense_rating_core(spark, data_dir),
        _reference_k_core(_load_edges(data_dir), 20, 5),
    )


def test_long_path_forms_single_component(spark):
    edges = _build_path_graph(300) | {(-1, 5000), (5000, -1)}
    assert_rows_equal(
        connected_components(create_df(spark, [(*edge, 3.0) for edge in edges])),
        _reference_connected_components(edges),
    )


@pytest.mark.usefixtures("as_if_large")
def test_k_core_iteratively_prunes_dangling_path(spark):
    edges = _build_path_graph(4) | {
        (user, item) for user in (2000, 2001) for item in (0, 2000)
    }
    core = find_k_core(
        create_df(spark, [(*edge, 3.0) for edge in edges] * 2), min_items=2, min_users=2
    )
    assert_rows_equal(
        core, [("user", 2000, 2), ("user", 2001, 2), ("item", 0, 2), ("item", 2000, 2)]
    )


def test_random_walk_matches_reference(spark, awkward_dir):
    edges = {
        (user, item)
        for user, item, rating in delivered_ratings(spark, awkward_dir).collect()
        if rating >= 4
    }
    seed_items = {
        item
        for _, item, rating in sheet_ratings(spark, awkward_dir).collect()
        if rating >= 4
    }
    item_masses = queries.sheet_random_walk(spark, awkward_dir).collect()
    assert_rows_equal(item_masses, _reference_random_walk(edges, seed_items, 10))
    assert sum(row.mass for row in item_masses) == pytest.approx(1)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "favourites", [{0, 4000}, {4000}], ids=["one linked favourite", "none"]
)
def test_random_walk_respects_step_limit(spark, favourites):
    edges = _build_path_graph(6)
    ratings = create_df(spark, [(*edge, 4.0) for edge in edges])
    seed_ratings = create_df(spark, [(0, item, 5.0) for item in favourites])
    assert_rows_equal(
        random_walk_with_restart(ratings, seed_ratings, steps=2),
        _reference_random_walk(edges, favourites, 2),
    )


def test_path_pruning_does_not_rescan_large_core(spark):
    # Every user and item in the core has degree 4.
    core = spark.range(40_000).selectExpr(
        "2000 + id DIV 4 AS user_id", "2000 + (id DIV 4 + id % 4) % 10000 AS item_id"
    )

    def measure_rows_scanned(path_length: int) -> int:
        path_edges = create_df(
            spark,
            [*_build_path_graph(path_length), (2000, 0)],
            "user_id bigint, item_id bigint",
        )
        with settings(
            spark, {"parquet.page.row.count.limit": "200"}
        ), track_rows_scanned(spark) as get_rows_scanned:
            assert_rows_equal(
                find_k_core(core.union(path_edges), 2, 2).groupBy("n_links").count(),
                [(4, 20_000)],
            )
        return get_rows_scanned()

    assert measure_rows_scanned(5) - measure_rows_scanned(1) < 40_000 / 2
