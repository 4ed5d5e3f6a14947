"""Tests for linked account detection, rating burst detection and association rule mining."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from halfstar.operators.quality.accounts import find_linked_users
from halfstar.operators.quality.bursts import find_bursts
from halfstar.operators.similarity.queries import liked_together_rules
from halfstar.operators.similarity.rules import mine_association_rules
from tests.build import at, create_df, write_data_dir
from tests.compare import assert_rows_equal
from tests.tiny import to_rating_rows


def test_links_accounts_at_inclusive_jaccard_threshold_and_groups_transitively(spark):
    items_by_user = {
        9: range(20),
        8: range(25),
        7: range(25),
        6: range(31),
        5: range(39),
        # One item below the minimum required for matching.
        4: range(19),
        20: range(100, 5100),
        21: range(600, 5600),
        22: range(1200, 6200),
    }
    ratings = create_df(
        spark,
        [
            (user, item, 3.0)
            for user, items in items_by_user.items()
            for item in [*items, items[0]]
        ],
    )
    expected = [
        (9, 20, 2, 7, 0.8, 6, 4),
        (8, 25, 3, 7, 1.0, 6, 4),
        (7, 25, 3, 8, 1.0, 6, 4),
        (6, 31, 2, 7, 25 / 31, 6, 4),
        (20, 5000, 1, 21, 45 / 55, 20, 2),
        (21, 5000, 1, 20, 45 / 55, 20, 2),
    ]
    assert_rows_equal(find_linked_users(ratings), expected)


def test_bursts_require_history_ten_ratings_and_five_times_baseline_rate(spark):
    daily_ratings_by_item = {
        1: {
            0: (1, 2.0),
            27: (10, 2.0),
            28: (10, 5.0),
            29: (30, 1.0),
            30: (9, 2.0),
            31: (11, 4.0),
        },
        2: {10: (56, 3.0), 38: (10, 5.0)},
        3: {10: (57, 3.0), 38: (10, 5.0)},
        4: {90: (10, 5.0)},
    }
    rows = [
        (i % 12, item, rating, at(days=day, hours=23 - i % 24))
        for item, daily_ratings in daily_ratings_by_item.items()
        for day, (count, rating) in daily_ratings.items()
        for i in range(count)
    ]
    bursts = [
        (1, 28, 29, 40, 12, 2.0, 2.0),
        (1, 31, 31, 11, 11, 4.0, 2.0),
        (2, 38, 38, 10, 10, 5.0, 3.0),
    ]
    bursts.append((4, 90, 90, 10, 10, 5.0, None))
    expected = [
        (item, at(days=start_day).date(), at(days=end_day).date(), *stats)
        for item, start_day, end_day, *stats in bursts
    ]
    assert_rows_equal(
        find_bursts(create_df(spark, [*rows, (1, 1, 5.0, None)], "ratings")), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_association_rules_match_brute_force(spark):
    baskets = {
        user: [item for item in range(2, 11) if user % item == 0 or user % 13 == item]
        for user in range(300)
    }
    baskets = {user: items for user, items in baskets.items() if items}
    support = Counter(
        itemset
        for items in baskets.values()
        for n in range(1, 10)
        for itemset in combinations(items, n)
    )
    expected = [
        (
            list(antecedent),
            consequent,
            count,
            count / support[antecedent],
            count / support[antecedent] * len(baskets) / support[consequent,],
        )
        for itemset, count in support.items()
        for consequent in itemset
        if (antecedent := tuple(item for item in itemset if item != consequent))
        and count >= max(len(baskets) / 15, support[antecedent] / 2)
    ]
    assert max(len(rule[0]) for rule in expected) >= 3
    ratings = [
        (user, item, 4.0) for user, items in baskets.items() for item in items * 2
    ] + [(-1, 2, 3.5)]
    assert_rows_equal(
        mine_association_rules(
            create_df(spark, ratings), min_users=5, min_share=Fraction(1, 15)
        ),
        expected,
    )


def test_antecedent_items_are_sorted_numerically(spark, tmp_path, empty_dir):
    ratings = to_rating_rows(
        [(user, item, 5.0) for user in range(20) for item in (-1, 9, 10)]
    )
    rules = liked_together_rules(
        spark, write_data_dir(tmp_path, ratings=ratings)
    ).filter("item_id = -1")
    assert_rows_equal(
        rules, [(antecedent, -1, 20, 1.0, 1.0) for antecedent in ("9", "10", "9,10")]
    )
    assert_rows_equal(liked_together_rules(spark, empty_dir), [])
