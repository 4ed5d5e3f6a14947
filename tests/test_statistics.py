"""Tests comparing statistics with hand-computed values and sketch estimates with exact counts."""

import numpy as np
import pytest

from halfstar.operators.statistics import queries
from halfstar.operators.statistics.means import find_entities_near_global_mean, profile
from halfstar.operators.statistics.measurements import (
    compute_duration_ratio,
    summarize_durations,
)
from halfstar.operators.statistics.popularity import compute_popularity_curve
from halfstar.operators.statistics.sketches import estimate_distinct_raters, most_rated
from tests.build import create_df, read_valid_ratings
from tests.compare import assert_rows_equal, get_executed_plan
from tests.tiny import TRAIN


def test_profile(spark):
    item_means = [4.25, 5 / 3, 4.5, 4, 4, 3]
    user_stats = ("user", 12, 6, 3.5, 1.0, 5.0, 3.25, 1 / 6, False)
    item_stats = ("item", 12, 6, 3.5, 5 / 3, 4.5, sum(item_means) / 6, 0.0, False)
    assert_rows_equal(profile(create_df(spark, TRAIN)), [user_stats, item_stats])


def test_near_global_mean_excludes_half_star_boundary(spark):
    assert_rows_equal(
        find_entities_near_global_mean(create_df(spark, TRAIN)), [("user", 5, 3.5, 3.5)]
    )


def test_near_global_mean_is_robust_to_floating_point_error(spark):
    assert (
        abs(5 / 3 - 13 / 6) < 0.5
    ), "in floating point the first user seems closer than they are"
    ratings = [
        (1, 1, 1.0),
        (1, 1, 2.0),
        (1, 1, 2.0),
        (2, 1, 2.0),
        (2, 1, 3.0),
        (2, 1, 3.0),
    ]
    assert_rows_equal(
        find_entities_near_global_mean(create_df(spark, ratings)),
        [("item", 1, 13 / 6, 13 / 6)],
    )


def test_popularity_curve_breaks_ties_by_id(spark):
    ranked_counts = [
        (1, 4, 4),
        (2, 3, 7),
        (3, 2, 9),
        (4, 1, 10),
        (5, 1, 11),
        (6, 1, 12),
    ]
    expected = [
        (item, count, item, cumulative / 12, (count / 4) ** 0.0625)
        for item, count, cumulative in ranked_counts
    ]
    assert_rows_equal(compute_popularity_curve(create_df(spark, TRAIN)), expected)


def test_duration_stats_use_population_stddev_and_ratio_of_means(spark):
    rows = [
        ("global", 1.0),
        ("global", 3.0),
        ("global", None),
        ("baseline", 10.0),
        ("baseline", np.inf),
    ]
    timings = create_df(spark, rows, "method_name string, duration_us double")
    expected = [
        ("global", 2, 1.0, 3.0, 2.0, 1.0),
        ("baseline", 1, 10.0, 10.0, 10.0, 0.0),
    ]
    assert_rows_equal(summarize_durations(timings, ["method_name"]), expected)
    assert_rows_equal(compute_duration_ratio(timings, []), [(10.0, 2.0, 5.0)])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_executed_plan(queries.user_means(spark, small_dir))
    assert "PushedFilters: [IsNotNull(user_id)" in plan and "rated_at" not in plan


def test_distinct_rater_estimates_ignore_repeat_votes(spark, awkward_dir):
    exact_counts = (
        read_valid_ratings(awkward_dir)
        .groupby("item_id")
        .user_id.agg(["size", "nunique"])
    )
    assert_rows_equal(
        queries.approx_distinct_raters(spark, awkward_dir), exact_counts.itertuples()
    )


def test_distinct_rater_estimates_at_high_cardinality(spark):
    ratings = spark.range(400_000).selectExpr(
        "id % 100000 AS user_id", "id % 4 AS item_id"
    )
    for item in estimate_distinct_raters(ratings).collect():
        assert item.n_ratings == 100_000 and item.approx_raters == pytest.approx(
            25_000, rel=0.05
        )


def test_most_rated_finds_heavy_hitters_in_long_tailed_data(spark):
    # Items -1, -2 and -3 account for 33.3%, 0.2% and 0.09% of the rows. All remaining rows have unique item IDs.
    item_expr = "CASE WHEN slot < 3330 THEN -1 WHEN slot < 3350 THEN -2 WHEN slot < 3359 THEN -3 ELSE id END AS item_id"
    ratings = spark.range(300_000).selectExpr("id % 10000 AS slot", item_expr)
    heavy_hitters = {row.item_id: row for row in most_rated(ratings).collect()}
    assert set(heavy_hitters) == {-1, -2} and heavy_hitters[-1].n_total == 300_000
    assert heavy_hitters[-1].approx_ratings == pytest.approx(99_900, abs=300)
    assert heavy_hitters[-2].approx_ratings == pytest.approx(600, abs=300)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_quantile_estimates_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    ratings = read_valid_ratings(data_dir)
    estimates = queries.approx_profile_quantiles(spark, data_dir).collect()
    assert len(estimates) == 28
    for row in estimates:
        agg_func = {"mean_rating": "mean", "n_ratings": "size"}[row.measure]
        values = np.sort(ratings.groupby(f"{row.entity}_id").rating.agg(agg_func))
        ranks = 1 + np.flatnonzero(values == row.estimate)
        assert row.n_ids == len(values)
        assert (
            np.abs(ranks - len(values) * row.percentile / 100).min()
            <= 0.005 * len(values) + 1
        )


def test_sketches_handle_empty_input(spark, empty_dir):
    assert_rows_equal(queries.approx_most_rated_items(spark, empty_dir), [])
    assert_rows_equal(
        queries.approx_profile_quantiles(spark, empty_dir).select("n_ids", "estimate"),
        [(0, None)] * 28,
    )
