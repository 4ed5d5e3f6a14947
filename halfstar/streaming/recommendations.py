"""Update popularity-damped recommendations as users vote, keeping the model's item parameters fixed."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import DEFAULT_TOP_K
from halfstar.functions.validity import PAIR_KEYS
from halfstar.operators.history.appends import union_ratings
from halfstar.operators.prediction.model import BaselineModel
from halfstar.operators.recommendation.lists import POPULAR, catalog_shortlists
from halfstar.operators.recommendation.shortlists import (
    truncate_shortlists,
    compute_band_depths,
    get_top_unrated_items,
)
from halfstar.operators.statistics.means import totals
from halfstar.plans.clustering import cluster_by_keys, filter_by_keys
from halfstar.plans.scratch import materialize, materialize_if_large, scratch_scope
from halfstar.sources.versioned import VersionedFolder
from halfstar.streaming.feeds import extract_distinct_votes
from halfstar.streaming.job import StreamJob


class LiveRecommendations(StreamJob):
    """Recomputes recommendations for each user in a batch, using their updated mean and excluding rated items."""

    TABLES = {"votes": [], "lists": ["user_id"]}
    LOOKED_UP_BY = {"votes": ["user_id"]}

    def start(
        self, changes: DataFrame, ratings: DataFrame, k: int = DEFAULT_TOP_K
    ) -> Self:
        """Start consuming a stream of rating changes.

        The first run saves a snapshot of `ratings`, clustered by user, along with the fitted model's item shortlists.
        Restarts reuse that snapshot and ignore any later changes to `ratings`.
        """
        snapshot = VersionedFolder(self.spark, f"{self.output_dir}/model")
        if not snapshot.latest():
            with scratch_scope(self.spark):
                model = BaselineModel.fit_now(ratings)
                history = cluster_by_keys(
                    ratings.select(*PAIR_KEYS, "rating"), ["user_id"]
                )
                snapshot.replace(
                    ratings=history,
                    shortlists=catalog_shortlists(model, model.items, [POPULAR]),
                )
        self._ratings, self._shortlists, self._k = (
            snapshot.read("ratings"),
            snapshot.read("shortlists"),
            k,
        )
        return self._run(extract_distinct_votes(changes).select(*PAIR_KEYS, "rating"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_users = batch.select("user_id").distinct()
        user_ratings = union_ratings(batch, filter_by_keys(self._ratings, batch_users))
        if not self.tables.is_blank():
            user_ratings = union_ratings(
                user_ratings, self.tables.read("votes", matching=batch_users)
            )
        user_ratings = materialize(user_ratings)
        user_totals = materialize(totals(user_ratings, "user_id"))
        shortlists = materialize_if_large(
            truncate_shortlists(
                self._shortlists, compute_band_depths(user_totals, self._k)
            )
        )
        ranked = get_top_unrated_items(
            shortlists, [POPULAR], user_totals, user_ratings, self._k
        )
        # Store one row per user so that upserting a shorter or empty list fully replaces the previous one.
        recommendations = ranked.groupBy("user_id").agg(
            F.collect_list(F.struct("rank", "item_id", "score")).alias("entries")
        )
        self.tables.commit(
            batch_id,
            votes=batch,
            lists=batch_users.join(recommendations, "user_id", "left"),
        )

    def result(self) -> DataFrame:
        return self.tables.read("lists").select("user_id", F.inline("entries"))
