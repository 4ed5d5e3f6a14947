"""Request scoring and drift monitoring for a fixed baseline model."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.validity import PAIR_KEYS
from halfstar.operators.evaluation.accuracy import method_errors
from halfstar.operators.prediction.model import BaselineModel
from halfstar.operators.prediction.predictors import popular_score, prediction
from halfstar.streaming.feeds import extract_distinct_votes
from halfstar.streaming.job import StreamJob


class RequestScorer(StreamJob):
    """Appends one row per request with the baseline `prediction` and its `popular_score` (null for unseen items)."""

    TABLES = {"answers": []}

    def start(self, requests: DataFrame, model: BaselineModel) -> Self:
        """Start scoring a stream of requests with a saved or materialized model."""
        self._model = model
        return self._run(requests.select("request_id", *PAIR_KEYS))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        scores = [
            prediction("baseline").alias("prediction"),
            popular_score().alias("popular_score"),
        ]
        self.tables.commit(
            batch_id,
            answers=self._model.describe(batch).select(*batch.columns, *scores),
        )

    def result(self) -> DataFrame:
        return self.tables.read("answers")


class ErrorMonitor(StreamJob):
    """Tracks the daily MAE of the four main predictors on new votes. Rising error indicates a need to retrain."""

    TABLES = {"errors": ["vote_day", "method"]}

    def start(self, changes: DataFrame, model: BaselineModel) -> Self:
        """Start evaluating a saved or materialized model against a stream of rating changes."""
        self._model = model
        return self._run(
            extract_distinct_votes(changes).select(
                *PAIR_KEYS, "rating", F.to_date("changed_at").alias("vote_day")
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        errors = method_errors(self._model.describe(batch), ["vote_day"])
        sums = errors.selectExpr(
            "vote_day", "method", "n_test AS n_votes", "n_test * mae AS error_sum"
        )
        if not self.tables.is_blank():
            sums = sums.unionByName(
                self.tables.read("errors", matching=batch.select("vote_day"))
            )
        daily_totals = sums.groupBy("vote_day", "method").agg(
            *[F.sum(name).alias(name) for name in ("n_votes", "error_sum")]
        )
        self.tables.commit(batch_id, errors=daily_totals)

    def result(self) -> DataFrame:
        return self.tables.read("errors").selectExpr(
            "vote_day", "method", "n_votes", "error_sum / n_votes AS mae"
        )
