"""Tests for data quality checks on incoming data."""

import math

import pytest

from halfstar.errors import DataCheckError
from halfstar.operators.quality.audits import count_quality_issues
from halfstar.operators.quality.checks import (
    check_line_counts,
    check_row_count,
    check_sheet_entries,
)
from halfstar.operators.quality.manipulation import (
    compute_repeat_vote_impact,
    flag_suspect_raters,
)
from halfstar.plans.scratch import materialize
from halfstar.plans.sizes import estimate_partition_count
from halfstar.session import settings
from tests.build import at, create_df
from tests.compare import assert_rows_equal
from tests.costs import rows_shuffled


def test_row_count(spark):
    assert_rows_equal(check_row_count(spark.range(3), 3, strict=True), [(3, 3, True)])
    assert_rows_equal(check_row_count(spark.range(3), 4), [(3, 4, False)])
    with pytest.raises(DataCheckError, match="expected number of rows"):
        check_row_count(spark.range(3), 4, strict=True)


def test_strict_mode_raises_on_missing_file(spark):
    lines = create_df(
        spark, [(1, "a", "train", None), (2, "a", "train", "")], "rating_lines"
    )
    assert_rows_equal(
        check_line_counts(
            lines, create_df(spark, [("a", 2)], "file_manifest"), strict=True
        ),
        [("a", 2, 2, True)],
    )
    with pytest.raises(DataCheckError, match="lost"):
        check_line_counts(
            lines,
            create_df(spark, [("a", 2), ("lost", 1)], "file_manifest"),
            strict=True,
        )


def test_sheet_check_fails_on_any_single_violation(spark):
    extra_entries = {
        1: [(99, None)],
        2: [(1, None)],
        3: [(50, math.nan)],
        4: [(None, None)],
        5: [],
    }
    entries = [(user, item, 4.0) for user in extra_entries for item in range(20)]
    entries += [
        (user, *entry)
        for user, user_entries in extra_entries.items()
        for entry in user_entries
    ]
    entries += [(6, item, 4.0) for item in range(19)]
    history = create_df(spark, [(5, None, None, None)], "ratings")
    catalog = create_df(spark, [], "movies")
    results = check_sheet_entries(create_df(spark, entries), history, catalog)
    assert_rows_equal(
        results.select("user_id", "ok"), [(user, user == 1) for user in range(1, 7)]
    )


def test_audit_counts_multiple_issues_per_row(spark):
    history = create_df(
        spark,
        [(1, 1, 4.0, at()), (1, 1, 9.0, at()), *[(None, 2, math.nan, None)] * 2],
        "ratings",
    )
    counts = count_quality_issues(
        history, create_df(spark, [(1, "Known")], "movies")
    ).select("problem", "n_rows")
    expected = {
        "null_user": 2,
        "null_item": 0,
        "null_rating": 0,
        "null_time": 2,
        "out_of_range": 3,
    }
    assert_rows_equal(
        counts,
        (expected | {"unknown_item": 2, "repeated_row": 1, "repeated_pair": 1}).items(),
    )


def test_repeat_votes_are_reported_per_item_and_per_user(spark):
    ratings = create_df(
        spark, [*[(1, 1, 5.0)] * 4, (2, 1, 2.0), (2, 2, 3.0), *[(3, 3, 1.0)] * 3]
    )
    assert_rows_equal(
        compute_repeat_vote_impact(ratings),
        [(1, 5, 2, 4.4, 3.5, 0.9), (3, 3, 1, 1.0, 1.0, 0.0)],
    )
    expected_users = [
        (1, 4, 3, 1.0, 3.0, True),
        (2, 2, 0, 0.0, 3.0, False),
        (3, 3, 2, 1.0, None, False),
    ]
    assert_rows_equal(flag_suspect_raters(ratings), expected_users)


@pytest.mark.usefixtures("as_if_large")
def test_audit_scales_partitions_with_input_size_and_avoids_user_item_join(spark):
    columns = (
        "xxhash64(id) AS user_id",
        "id % 10 AS item_id",
        "3D AS rating",
        "timestamp_ntz'2024-01-01' AS rated_at",
    )
    small_df, large_df = (
        materialize(spark.range(n_rows).selectExpr(*columns))
        for n_rows in (10_000, 40_000)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}), rows_shuffled(
        spark
    ) as shuffled:
        assert estimate_partition_count(large_df) > 2 * estimate_partition_count(
            small_df
        )
        issues = count_quality_issues(
            large_df, create_df(spark, [(0, "Known")], "movies")
        ).collect()
    assert [(row.problem, row.n_rows) for row in issues if row.n_rows] == [
        ("unknown_item", 36_000)
    ]
    assert shuffled() < 2.1 * 40_000
