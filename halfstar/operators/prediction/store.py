"""Persist a baseline model for scoring jobs and update it incrementally with new votes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.functions.scoring import to_deviation
from halfstar.functions.validity import PAIR_KEYS, is_rating_update
from halfstar.operators.history.appends import union_ratings
from halfstar.operators.prediction.model import BaselineModel, fit_global_stats
from halfstar.operators.statistics.means import merge_totals, totals
from halfstar.plans.checksums import fingerprint
from halfstar.plans.joins import lookup_join
from halfstar.plans.scratch import materialize
from halfstar.sources.versioned import VersionedFolder

_FIT, _REFRESH = "fit", "refresh"


class ModelStore:
    """A versioned model directory. Tables are published atomically, so readers always see a consistent model."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        self._folder = VersionedFolder(spark, model_dir)

    def save(self, model: BaselineModel, fitted_on: DataFrame | None = None) -> None:
        """Publish a newly fitted model, discarding the votes applied to earlier models.

        The model can be refreshed later only if its training data is passed as `fitted_on`.
        """
        self._save(model, _FIT if fitted_on is None else _build_fit_label(fitted_on))

    def load(self, *, as_fitted: bool = False) -> BaselineModel:
        """Load the current model or, with `as_fitted`, the last saved model before any votes were applied."""
        versions = self._folder.live_versions()
        selected = versions[:1] if as_fitted else versions[-1:]
        return BaselineModel(
            *(
                self._folder.read_from(selected, table)
                for table in ("overall", "users", "items")
            )
        )

    def load_or_fit(self, ratings: DataFrame) -> BaselineModel:
        """Load the current model, first fitting one on `ratings` and saving it if none exists."""
        if not self._folder.latest():
            self.save(BaselineModel.fit_now(ratings), ratings)
        return self.load()

    def refresh(
        self,
        fitted_on: DataFrame,
        changes: DataFrame,
        *,
        refit_if_changed: bool = False,
    ) -> None:
        """Incrementally apply the unprocessed votes in a change feed. The result is equivalent to a full refit.

        A vote changes the user's mean and therefore the deviation of all their ratings, so the affected users' rows
        are read from `fitted_on`, the saved model's training data. If its fingerprint does not match the saved one,
        raise `DataCheckError` or, with `refit_if_changed`, refit on `fitted_on` before applying the votes.
        """
        label = _build_fit_label(fitted_on)
        if label not in [version.label for version in self._folder.live_versions()[:1]]:
            if not refit_if_changed:
                raise DataCheckError(
                    f"The model in {self._folder.path} was not fitted on these ratings. Fit it again."
                )
            self._save(BaselineModel.fit_now(fitted_on), label)
        votes = (
            changes.filter(is_rating_update())
            .select("change_id", *PAIR_KEYS, "rating")
            .distinct()
        )
        history = fitted_on.select(*PAIR_KEYS, "rating")
        if refresh_versions := self._folder.live_versions()[1:]:
            applied_votes = self._folder.read_from(refresh_versions, "votes")
            votes = votes.join(applied_votes, "change_id", "left_anti")
            history = union_ratings(history, applied_votes)
        votes = materialize(votes)
        if votes.isEmpty():
            return
        model = update_model_with_votes(self.load(), history, votes)
        tables = {
            "overall": model.overall,
            "users": model.users,
            "items": model.items,
            "votes": votes,
        }
        self._folder.extend(_REFRESH, **tables)

    def _save(self, model: BaselineModel, label: str) -> None:
        self._folder.replace(
            label, overall=model.overall, users=model.users, items=model.items
        )


def _build_fit_label(ratings: DataFrame) -> str:
    return f"{_FIT}-{fingerprint(ratings.select(*PAIR_KEYS, 'rating'))}"


def update_model_with_votes(
    model: BaselineModel, history: DataFrame, votes: DataFrame
) -> BaselineModel:
    """Return the model for `history` plus `votes` by incrementally updating a `model` fitted on `history` alone."""
    vote_totals = totals(votes, "user_id")
    old_totals = model.users.join(vote_totals, "user_id", "left_semi")
    voters = merge_totals(old_totals.unionByName(vote_totals), "user_id")
    voters = materialize(
        voters.join(
            old_totals.selectExpr("user_id", "mean_rating AS old_mean"),
            "user_id",
            "left",
        )
    )

    ratings = history.select(*PAIR_KEYS, "rating", F.lit(False).alias("is_new"))
    ratings = ratings.unionByName(
        votes.select(*PAIR_KEYS, "rating", F.lit(True).alias("is_new"))
    )
    rating, is_new = F.col("rating"), F.col("is_new")
    old_deviation = F.when(is_new, 0.0).otherwise(
        to_deviation(rating, F.col("old_mean"))
    )
    deltas = lookup_join(
        ratings, voters.select("user_id", "mean_rating", "old_mean"), "user_id", "inner"
    ).select(
        "item_id",
        is_new.cast("long").alias("n_ratings"),
        F.when(is_new, rating).alias("rating_sum"),
        (to_deviation(rating, F.col("mean_rating")) - old_deviation).alias(
            "deviation_sum"
        ),
    )
    item_totals = model.items.selectExpr(
        "item_id", "n_ratings", "rating_sum", "deviation * n_ratings AS deviation_sum"
    )
    items = materialize(
        item_totals.unionByName(deltas)
        .groupBy("item_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
            F.expr("sum(rating_sum) / sum(n_ratings)").alias("mean_rating"),
            F.expr("sum(deviation_sum) / sum(n_ratings)").alias("deviation"),
        )
    )
    users = model.users.join(voters, "user_id", "left_anti").unionByName(
        voters.drop("old_mean")
    )
    return BaselineModel(fit_global_stats(items), users, items)
