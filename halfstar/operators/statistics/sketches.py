"""Approximate statistics from mergeable sketches, whose size does not grow with the number of ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.reshape import explode_variants
from halfstar.operators.statistics.means import (
    compute_entity_totals,
    with_placeholder_entities,
)

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
_MERGE_BUCKETS = 1024


def estimate_distinct_raters(ratings: DataFrame, log2_registers: int = 12) -> DataFrame:
    """Return each item's exact row count and HyperLogLog distinct user count (1.6% standard error by default).

    The sketches start sparse, so the long tail of rarely rated items stays cheap and is counted exactly.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_registers))
    item_counts = ratings.groupBy("item_id").agg(
        F.count("*").alias("n_ratings"), estimate.alias("approx_raters")
    )
    return item_counts.withColumn(
        "approx_raters", F.expr("least(greatest(approx_raters, 1), n_ratings)")
    )


def estimate_profile_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of the per-user and per-item means and counts, with rank error at most 1/`accuracy`."""
    measures = ("mean_rating", "n_ratings")
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = with_placeholder_entities(compute_entity_totals(ratings)).groupBy(
        "entity"
    )
    sketches = sketches.agg(
        F.count("entity_id").alias("n_ids"),
        *[
            F.percentile_approx(F.col(name).cast("double"), fractions, accuracy).alias(
                name
            )
            for name in measures
        ],
    )
    by_measure = explode_variants(
        "measure", {name: {"estimates": F.col(name)} for name in measures}
    )
    estimates = {
        percentile: {"estimate": F.get("estimates", i)}
        for i, percentile in enumerate(percentiles)
    }
    return (
        sketches.select("entity", "n_ids", by_measure)
        .select("entity", "measure", "n_ids", explode_variants("percentile", estimates))
        .select("entity", "measure", "percentile", "n_ids", "estimate")
    )


def most_rated(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the heavy hitters: every item with at least `min_share` of all ratings and none with under half that.

    A frequent-items sketch that tracks t items has a count error of at most 3.5/t of all rows. The sketch is sized to
    keep that under a quarter of `min_share`, and the threshold lies midway between the two bounds.
    """
    max_tracked = round(16 / min_share)
    max_results = round(2 / min_share)
    # Merge in two stages so that no single task receives the sketch of every input partition.
    buckets = ratings.withColumn(
        "lane", F.spark_partition_id() % _MERGE_BUCKETS
    ).groupBy("lane")
    partial = buckets.agg(
        F.expr(f"approx_top_k_accumulate(item_id, {max_tracked}) AS sketch"),
        F.count("*").alias("n_rows"),
    )
    # Spark cannot merge zero sketches. Grouping by a constant returns no rows for empty input.
    merged = partial.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("n_rows").alias("n_total"),
    )
    item_counts = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_results}))", "n_total"
    )
    heavy_hitters = item_counts.filter(
        F.col("count") >= 0.75 * min_share * F.col("n_total")
    )
    return heavy_hitters.toDF("item_id", "approx_ratings", "n_total")
