"""Maintain current ratings and per-user and per-item means from a change feed of updates and deletes."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.reshape import explode_entities
from halfstar.functions.validity import PAIR_KEYS, is_valid_change
from halfstar.operators.history.versions import changes_to_states, get_latest_states
from halfstar.streaming.job import StreamJob

_ENTITY_KEYS = ["entity", "entity_id"]


class LiveRatings(StreamJob):
    """Maintains the latest change per user-item pair. Tombstones are kept so stale, late ratings cannot undo a delete."""

    TABLES = {"pairs": PAIR_KEYS}

    def start(self, changes: DataFrame) -> Self:
        """Start consuming a stream of rating changes."""
        self._set_aside(changes.filter(~is_valid_change()), "quarantine")
        return self._run(get_latest_states(changes_to_states(changes)), "update")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.commit(batch_id, pairs=batch)

    def result(self) -> DataFrame:
        pairs = self.tables.read("pairs")
        return pairs.selectExpr(
            *PAIR_KEYS,
            "change_id",
            "rated_at AS changed_at",
            "rating IS NULL AS removed",
            "rating"
        )

    def quarantine(self) -> DataFrame:
        """Return the distinct changes that failed validation."""
        return self._side_table("quarantine").distinct()


class LiveMeans(StreamJob):
    """Maintains the mean rating per user and per item, retracting ratings that are superseded or deleted."""

    TABLES = LOOKED_UP_BY = {"pairs": PAIR_KEYS, "means": _ENTITY_KEYS}

    def start(self, changes: DataFrame) -> Self:
        """Start consuming a stream of rating changes."""
        return self._run(get_latest_states(changes_to_states(changes)), "update")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deltas = _compute_rating_deltas(batch, 1)
        if not self.tables.is_blank():
            previous_ratings = self.tables.read(
                "pairs", matching=batch.select(*PAIR_KEYS)
            )
            previous_totals = self.tables.read(
                "means", matching=batch.select(explode_entities())
            )
            deltas = deltas.unionByName(
                _compute_rating_deltas(previous_ratings, -1)
            ).unionByName(previous_totals)
        totals = deltas.groupBy(*_ENTITY_KEYS).agg(
            *[F.sum(name).alias(name) for name in ("n_ratings", "rating_sum")]
        )
        self.tables.commit(batch_id, pairs=batch, means=totals)

    def result(self) -> DataFrame:
        totals = self.tables.read("means").filter("n_ratings > 0")
        return totals.selectExpr(
            *_ENTITY_KEYS, "n_ratings", "double(rating_sum) / n_ratings AS mean_rating"
        )


def _compute_rating_deltas(pairs: DataFrame, sign: int) -> DataFrame:
    # Decimal sums are exact, so retracting a rating introduces no rounding error.
    rating = (sign * F.col("rating")).cast("decimal(38, 16)").alias("rating_sum")
    return pairs.filter("rating IS NOT NULL").select(
        explode_entities(), F.lit(sign).alias("n_ratings"), rating
    )
