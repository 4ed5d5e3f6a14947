"""Release job: publish the merged ratings, the refitted model and all users' recommendations as one version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scoring import DEFAULT_TOP_K
from halfstar.functions.validity import PAIR_KEYS, is_valid_change, filter_valid_ratings
from halfstar.operators.history.versions import (
    changes_to_states,
    upsert_states,
    get_latest_states,
    ratings_to_states,
)
from halfstar.operators.prediction.model import BaselineModel
from halfstar.operators.recommendation.lists import (
    POPULAR,
    attach_titles,
    lists_for_users,
)
from halfstar.plans.checksums import fingerprint
from halfstar.plans.scratch import materialize, scratch_scope
from halfstar.sources.datasets import read_table
from halfstar.sources.versioned import VersionedFolder


def run_release(
    spark: SparkSession,
    ratings_path: str,
    changes_path: str,
    catalog_path: str,
    release_path: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Apply the change feed to the stored ratings, publish the popularity-damped lists, and report how they changed.

    Releases are published atomically. The write is skipped if the latest release has the same input rows and `k`.
    """
    ratings = filter_valid_ratings(read_table(spark, ratings_path, "ratings"))
    changes = read_table(spark, changes_path, "rating_changes")
    movies = read_table(spark, catalog_path, "movies")
    releases = VersionedFolder(spark, release_path)
    label = "_".join([f"top{k}", *map(fingerprint, (ratings, changes, movies))])
    latest = releases.latest()
    if not latest or latest.label != label:
        with scratch_scope(spark):
            releases.replace(label, **_release_tables(ratings, changes, movies, k))
    return releases.read("list_changes")


def read_release(
    spark: SparkSession, release_path: str, table: str = "lists"
) -> DataFrame:
    """Read a table from the latest release: lists, list_changes, ratings, quarantine, or overall/users/items (model)."""
    return VersionedFolder(spark, release_path).read(table)


def list_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two sets of lists, labelling each pair as entered, left, moved or kept, with its ranks and scores."""
    old_rank = F.col("before.rank")
    new_rank = F.col("after.rank")
    change = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(old_rank == new_rank, "kept")
        .otherwise("moved")
    )
    sides = ("before", "after")
    metric_cols = [
        F.col(f"{side}.{name}").alias(f"{name}_{side}")
        for name in ("rank", "score")
        for side in sides
    ]
    joined = before.alias("before").join(after.alias("after"), PAIR_KEYS, "full")
    return joined.select(*PAIR_KEYS, change.alias("list_change"), *metric_cols)


def _release_tables(
    ratings: DataFrame, changes: DataFrame, movies: DataFrame, k: int
) -> dict[str, DataFrame]:
    old_ratings = materialize(get_latest_states(ratings_to_states(ratings)))
    new_ratings = materialize(
        upsert_states(old_ratings, changes_to_states(changes)).filter(
            "rating IS NOT NULL"
        )
    )
    model = BaselineModel.fit_now(new_ratings)
    old_lists = materialize(
        lists_for_users(
            BaselineModel.fit_now(old_ratings), old_ratings, movies, [POPULAR], k
        )
    )
    new_lists = materialize(
        lists_for_users(model, new_ratings, movies, [POPULAR], k).drop("list_name")
    )
    return {
        "ratings": new_ratings.select(*PAIR_KEYS, "rating", "rated_at", "change_id"),
        "quarantine": changes.filter(~is_valid_change()).distinct(),
        "overall": model.overall,
        "users": model.users,
        "items": model.items,
        "lists": attach_titles(new_lists, movies),
        "list_changes": attach_titles(list_changes(old_lists, new_lists), movies),
    }
