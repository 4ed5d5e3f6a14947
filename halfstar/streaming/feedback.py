"""Match scoring requests to subsequent ratings for online evaluation."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.times import epoch_micros, hours
from halfstar.functions.validity import PAIR_KEYS, has_pair_keys, is_rating_update
from halfstar.plans.clustering import in_ranges, compute_covering_ranges
from halfstar.plans.scratch import materialize
from halfstar.plans.timeline import MIN, Timeline
from halfstar.streaming.job import StreamJob

_VOTE_COLUMNS = ["changed_at", "change_id", "rating"]
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


class RequestFeedback(StreamJob):
    """Matches each request to the earliest vote on its user-item pair within the horizon, or nulls while unmatched.

    A stream-stream join would match every request with every vote on a hot key, and would need a watermark to emit
    unmatched requests. Instead, both streams are appended to one event log, and each batch recomputes only the
    requests it can affect. Log reads are limited to the batch's user-item pairs and time ranges around its event dates.
    """

    TABLES = {"events": [], "feedback": ["request_id"]}
    LOOKED_UP_BY = {"events": PAIR_KEYS}

    def start(
        self, requests: DataFrame, changes: DataFrame, horizon_hours: int = 24
    ) -> Self:
        """Start consuming the scoring request and rating change streams."""
        self._horizon_hours = horizon_hours
        request_events = requests.select(
            *PAIR_KEYS,
            epoch_micros("requested_at").alias("micros"),
            "request_id",
            "requested_at",
        )
        votes = changes.filter(is_rating_update()).select(
            *PAIR_KEYS, epoch_micros("changed_at").alias("micros"), *_VOTE_COLUMNS
        )
        return self._run(request_events.unionByName(votes, allowMissingColumns=True))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_events = events = batch.filter(has_pair_keys())
        micros = F.col("micros")
        horizon = self._horizon_hours * _MICROS_PER_HOUR
        time_ranges = compute_covering_ranges(new_events, micros, _MICROS_PER_DAY)
        if not self.tables.is_blank():
            time_filter = in_ranges(
                micros, [(start - horizon, end + horizon) for start, end in time_ranges]
            )
            events = materialize(
                events.unionByName(
                    self.tables.read(
                        "events", new_events.select(*PAIR_KEYS), time_filter
                    )
                )
            )
        is_affected = in_ranges(
            micros, [(start - horizon, end) for start, end in time_ranges]
        )
        affected_requests = _with_next_vote(events, self._horizon_hours).filter(
            is_affected
        )
        null_key_requests = batch.filter(~has_pair_keys()).select("request_id")
        feedback = affected_requests.select("request_id", "vote.*").unionByName(
            null_key_requests, allowMissingColumns=True
        )
        self.tables.commit(batch_id, events=new_events, feedback=feedback)

    def result(self) -> DataFrame:
        return self.tables.read("feedback").select(
            "request_id", "change_id", "rating", "changed_at"
        )


def _with_next_vote(events: DataFrame, horizon_hours: int) -> DataFrame:
    """Return each request with the first `vote` at or after it within the horizon, breaking ties by lowest change_id."""
    is_request = F.col("request_id").isNotNull()
    # Order by descending event time, with votes before requests that have the same timestamp.
    timeline = Timeline(
        events.withColumn("_at", is_request.cast("long") - 2 * F.col("micros")), "_at"
    )
    matched = timeline.before(
        timeline.events,
        PAIR_KEYS,
        MIN,
        vote=F.when(~is_request, F.struct(*_VOTE_COLUMNS)),
    )
    within_horizon = F.col("vote.changed_at") <= F.col("requested_at") + hours(
        horizon_hours
    )
    return matched.filter(is_request).withColumn(
        "vote", F.when(within_horizon, F.col("vote"))
    )
