"""Running aggregates over prior events, without processing a hot key's whole history in a single task."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.plans.joins import KeyDistribution, lookup_join, row_salt
from halfstar.plans.scratch import materialize_if_large
from halfstar.plans.sizes import n_shares

SAMPLES_PER_SLICE = 8
# Bucketizer compares doubles, which represent integers exactly only below this limit.
_EXACT_IN_DOUBLE = 1 << 53


class MergeableAggregate(NamedTuple):
    """An aggregate function and a function that merges two of its partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
MIN = MergeableAggregate(F.min, F.least)


class Timeline:
    """Events ordered by the non-null bigint column `time_col`, and split into `time_slice` buckets of similar size.

    A hot key is processed per slice, each slice starting from the aggregates of the earlier ones. Every boundary
    timestamp gets its own odd-numbered slice. Rows in such a slice do not depend on each other, so they can be salted,
    which handles skew from a single timestamp with a large share of all events.
    """

    def __init__(self, events: DataFrame, time_col: str) -> None:
        self.at = time_col
        self.events = _with_time_slice(events, time_col, _cuts(events, time_col))

    def before(
        self,
        df: DataFrame,
        keys: Sequence[str],
        agg: MergeableAggregate,
        **values: Column,
    ) -> DataFrame:
        """Add each of `values` aggregated over strictly earlier events with the same `keys`; null if there are none.

        `df` must be this timeline's `events`, optionally with extra columns. Keys must not be null.
        """
        is_hot = KeyDistribution(self.events, keys).ways() > 1 if keys else F.lit(True)
        # Only hot keys are split by time slice.
        slice_id = F.when(is_hot, F.col("time_slice")).otherwise(-1)
        slice_keys = [*keys, "_piece"]
        sliced = self.events.withColumn("_piece", slice_id)
        prior_totals = materialize_if_large(
            _aggregate_prior_slices(sliced.filter(is_hot), keys, agg, values)
        )

        joined = lookup_join(
            df.withColumn("_piece", slice_id),
            prior_totals,
            KeyDistribution(sliced, slice_keys),
        )
        salted = joined.withColumn(
            "_lane", F.when(F.col("_piece") % 2 == 1, row_salt(df))
        )
        window = (
            Window.partitionBy(*slice_keys, "_lane")
            .orderBy(self.at)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        running_aggs = {
            name: agg.merge(agg.aggregate(value).over(window), F.col("_carried")[name])
            for name, value in values.items()
        }
        return salted.withColumns(running_aggs).select(*df.columns, *values)


def _aggregate_prior_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    agg: MergeableAggregate,
    values: dict[str, Column],
) -> DataFrame:
    """For each key and slice, aggregate `values` over the key's earlier slices."""
    totals = sliced.groupBy(*keys, "_piece").agg(
        *[agg.aggregate(value).alias(name) for name, value in values.items()]
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = F.struct(
        *[agg.aggregate(F.col(name)).over(window).alias(name) for name in values]
    )
    return totals.select(*keys, "_piece", prior_totals.alias("_carried"))


def _cuts(events: DataFrame, time_col: str) -> list[int]:
    """Return slice boundaries as quantiles of a fixed-size sample. They affect load balancing, never the result."""
    sample_size = n_shares(events) * SAMPLES_PER_SLICE
    sample = events.select(time_col).sample(
        sample_size / max(events.count(), sample_size), seed=0
    )
    timestamps = sorted(
        timestamp
        for (timestamp,) in sample.collect()
        if abs(timestamp) < _EXACT_IN_DOUBLE
    )
    return sorted(set(timestamps[::SAMPLES_PER_SLICE])) or [0]


def _with_time_slice(
    events: DataFrame, time_col: str, boundaries: list[int]
) -> DataFrame:
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=time_col,
        outputCol="_cuts_reached",
    )
    is_boundary = F.expr(f"{time_col} IN ({', '.join(map(str, boundaries))})")
    time_slice = 2 * F.col("_cuts_reached").cast("int") - is_boundary.cast("int")
    return (
        bucketizer.transform(events)
        .withColumn("time_slice", time_slice)
        .drop("_cuts_reached")
    )
