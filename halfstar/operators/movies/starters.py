"""Greedy maximum coverage: select a few starter movies so that as many users as possible like at least one.

A movie's marginal gain (its number of uncovered fans) never increases between picks. One pass over the liked pairs
therefore shortlists the top movies, and picks are made from an aggregate of their likes for as long as they outrank
the last computed gain of the best movie outside the shortlist. Only then are the liked pairs scanned again.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.scoring import get_liked_pairs
from halfstar.plans.joins import lookup_join
from halfstar.plans.scratch import materialize, scratch_scope

N_STARTER_MOVIES = 20
SHORTLIST_SIZE = 256


class _Pick(NamedTuple):
    item_id: int
    n_new_fans: int

    def beats(self, other: "_Pick") -> bool:
        return (self.n_new_fans, -self.item_id) > (other.n_new_fans, -other.item_id)


def select_starter_movies(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = N_STARTER_MOVIES,
    shortlist: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Return (rank, item_id, title, n_fans, n_new_fans, covered_share) for `k` greedily selected catalog movies.

    Each pick covers the most users not covered by earlier picks; ties go to the smaller id. `covered_share` is the
    cumulative coverage among users who like any catalog movie. The `shortlist` size affects only performance.
    """
    spark = ratings.sparkSession
    with scratch_scope(spark) as keep:
        likes = materialize(
            get_liked_pairs(
                lookup_join(ratings, movies.select("item_id"), "item_id", "left_semi")
            )
        )
        ranked = [
            (rank, *pick)
            for rank, pick in enumerate(
                islice(_iter_greedy_picks(likes, movies, shortlist), k), 1
            )
        ]
        picks = F.broadcast(
            spark.createDataFrame(
                ranked, "rank int, item_id bigint, n_new_fans bigint"
            ).coalesce(1)
        )
        like_counts = (
            likes.join(picks, "item_id", "left_semi")
            .groupBy("item_id")
            .agg(F.count("*").alias("n_fans"))
        )
        n_covered = F.sum("n_new_fans").over(Window.orderBy("rank"))
        coverage = F.try_divide(
            n_covered, likes.agg(F.count_distinct("user_id")).scalar()
        ).alias("covered_share")
        selected_movies = (
            movies.join(picks, "item_id")
            .join(like_counts, "item_id", "left")
            .fillna(0, "n_fans")
        )
        return keep(
            selected_movies.select(
                "rank", "item_id", "title", "n_fans", "n_new_fans", coverage
            )
        )


def _iter_greedy_picks(
    likes: DataFrame, movies: DataFrame, shortlist: int
) -> Iterator[_Pick]:
    remaining_items = movies.selectExpr("item_id", "0L AS n_fans")
    while top_items := _get_most_liked_items(
        remaining_items.union(likes.selectExpr("item_id", "1L")), shortlist + 1
    ):
        selected_ids = []
        for pick in _pick_from_candidates(
            likes, [item.item_id for item in top_items[:shortlist]]
        ):
            if not all(map(pick.beats, top_items[shortlist:])):
                break
            selected_ids.append(pick.item_id)
            yield pick
        is_selected = F.col("item_id").isin(selected_ids)
        remaining_items = remaining_items.filter(~is_selected)
        likes = materialize(
            lookup_join(
                likes,
                likes.filter(is_selected).select("user_id").distinct(),
                "user_id",
                "left_anti",
            )
        )


def _pick_from_candidates(
    likes: DataFrame, candidate_ids: list[int]
) -> Iterator[_Pick]:
    """Yield greedy picks from `candidate_ids` only. Users who like the same candidates are aggregated into one row."""
    candidate_likes = likes.filter(F.col("item_id").isin(candidate_ids))
    items_by_user = candidate_likes.groupBy("user_id").agg(
        F.collect_list("item_id").alias("liked")
    )
    itemset_counts = materialize(
        items_by_user.groupBy(F.sort_array("liked").alias("liked")).agg(
            F.count("*").alias("n_fans")
        )
    )
    remaining_ids = sorted(candidate_ids)
    while top_items := _get_most_liked_items(
        itemset_counts.selectExpr("explode(liked) AS item_id", "n_fans"), 1
    ):
        yield top_items[0]
        remaining_ids.remove(top_items[0].item_id)
        itemset_counts = itemset_counts.filter(
            ~F.array_contains("liked", top_items[0].item_id)
        )
    yield from (_Pick(item_id, 0) for item_id in remaining_ids)


def _get_most_liked_items(like_counts: DataFrame, limit: int) -> list[_Pick]:
    totals = like_counts.groupBy("item_id").agg(F.sum("n_fans").alias("n_fans"))
    return [
        _Pick(*row) for row in totals.orderBy(F.desc("n_fans"), "item_id").take(limit)
    ]
