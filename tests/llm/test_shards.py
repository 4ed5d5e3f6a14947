"""Tests that shard assignment balances sizes, colocates groups and assigns contiguous slots."""

import heapq
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.queries import balanced_shards
from halfstar.llm.shards import assignment
from halfstar.llm.shards.assignment import assign_shards
from halfstar.llm.shards.differencing import difference
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents


def _validate_and_get_shard_sizes(assignments: pd.DataFrame) -> list[int]:
    """Validate slot numbering and colocation of duplicate texts, then return shard sizes in ascending order."""
    for _, shard in assignments.sort_values("slot").groupby("shard"):
        assert (
            list(shard.slot) == list(range(len(shard)))
            and shard.doc_id.dropna().is_monotonic_increasing
        )
    assert assignments.groupby(["size", "text_crc32"]).shard.nunique().max() == 1
    return sorted(assignments.groupby("shard")["size"].sum())


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=30))
def test_two_shard_imbalance_matches_karmarkar_karp(sizes):
    heap = sorted(-size for size in sizes)
    while len(heap) > 1:
        heapq.heappush(heap, heapq.heappop(heap) - heapq.heappop(heap))
    assert np.ptp(np.bincount(difference(sizes, [0, 0]), sizes, 2)) == -heap[0]


def test_differencing_handles_three_shards_and_initial_loads():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(difference(sizes, [0, 0, 0]), sizes)) == [8, 11, 11]
    assert list(difference([3, 5], [10, 5, 7])) == [2, 1]
    assert list(difference([], [1, 2])) == [] and list(difference([4, 4], [0])) == [
        0,
        0,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_multi_lane_assignment_balances_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(assignment, "GROUPS_PER_LANE", 200)
    rng = random.Random(0)
    texts = (
        [f"{n} " + "x" * rng.randrange(200) for n in range(2000)]
        + ["copy" * 10] * 1000
        + ["y" * 30_000]
    )
    shard_sizes = _validate_and_get_shard_sizes(
        assign_shards(documents(spark, enumerate(texts)), 4).toPandas()
    )
    assert len(shard_sizes) == 4 and shard_sizes[-1] - shard_sizes[0] <= 5


def test_assigns_edge_case_rows_and_oversized_group(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "ab"),
        (3, "ab"),
        (4, "x" * 10**6),
        (5, "x" * 10**6),
    ]
    assignments = assign_shards(documents(spark, rows), 3)
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, text in rows
        for data in [(text or "").encode()]
    ]
    assert_rows_equal(assignments.select("doc_id", "size", "text_crc32"), expected)
    assert _validate_and_get_shard_sizes(assignments.toPandas()) == [5, 6, 2_000_002]
    assert_rows_equal(assign_shards(documents(spark, []), 3), [])


def test_supports_custom_group_column(spark):
    docs = documents(
        spark,
        [(n, str(n), n % 2) for n in range(10)],
        "doc_id bigint, text string, site bigint",
    )
    assert (
        assign_shards(docs, 4, "site")
        .selectExpr("doc_id % 2", "shard")
        .distinct()
        .count()
        == 2
    )


def test_sample_documents_are_balanced_across_eight_shards(spark, small_dir):
    shard_sizes = _validate_and_get_shard_sizes(
        balanced_shards(spark, small_dir).toPandas()
    )
    assert len(shard_sizes) == 8 and shard_sizes[-1] < 1.002 * shard_sizes[0]
