"""Rating activity metrics: daily vote counts and the most rated movies per seven-day sliding window."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import DEFAULT_TOP_K
from halfstar.functions.times import hours
from halfstar.operators.recommendation.lists import attach_titles
from halfstar.plans.ranking import top_k
from halfstar.streaming.feeds import extract_distinct_votes
from halfstar.streaming.job import StreamJob


class DailyRatings(StreamJob):
    """Computes daily on-time and late vote counts and the mean on-time rating. Late votes also go to a side table.

    Lateness is based on each vote's event time and arrival time rather than a watermark, so replays are deterministic.
    """

    TABLES = {"days": ["vote_day"]}

    def start(self, changes: DataFrame, grace_hours: int = 24) -> Self:
        """Start consuming a stream of rating changes."""
        is_late = F.col("arrived_at") > F.col("changed_at") + hours(grace_hours)
        self._set_aside(extract_distinct_votes(changes.filter(is_late)), "late_votes")
        votes_by_day = extract_distinct_votes(changes).groupBy(
            F.to_date("changed_at").alias("vote_day")
        )
        daily_stats = votes_by_day.agg(
            F.count_if(~is_late).alias("n_on_time"),
            F.count_if(is_late).alias("n_late"),
            F.avg(F.when(~is_late, F.col("rating"))).alias("mean_rating"),
        )
        return self._run(daily_stats, "update")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.commit(batch_id, days=batch)

    def result(self) -> DataFrame:
        return self.tables.read("days")

    def late_votes(self) -> DataFrame:
        """Return the deduplicated votes that arrived after the grace period."""
        return self._side_table("late_votes")


class TrendingItems(StreamJob):
    """Maintains the top-k items by vote count over a seven-day window that slides by one calendar day."""

    TABLES = {"charts": ["week_start", "rank"]}

    def start(
        self, changes: DataFrame, titles: DataFrame, k: int = DEFAULT_TOP_K
    ) -> Self:
        """Start consuming a stream of rating changes."""
        self._titles, self._k = titles, k
        exploded = extract_distinct_votes(changes).selectExpr(
            "*", "explode(sequence(0, 6)) AS days_into_week"
        )
        grouped = exploded.groupBy(
            F.date_sub(F.to_date("changed_at"), "days_into_week").alias("week_start"),
            "item_id",
        )
        return self._run(
            grouped.agg(
                F.count("*").alias("n_votes"), F.avg("rating").alias("mean_rating")
            ),
            "update",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so the only candidates are the previous top-k and the items updated in this batch.
        candidates = batch
        if not self.tables.is_blank():
            previous_top_items = self.tables.read(
                "charts", matching=batch.select("week_start")
            ).select(*batch.columns)
            candidates = batch.unionByName(
                previous_top_items.join(batch, ["week_start", "item_id"], "left_anti")
            )
        top_items = top_k(
            candidates, self._k, ["week_start"], [F.desc("n_votes"), F.col("item_id")]
        )
        self.tables.commit(batch_id, charts=attach_titles(top_items, self._titles))

    def result(self) -> DataFrame:
        return self.tables.read("charts")
