"""Audits that count rows violating the assumptions of model training and evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.reshape import explode_variants, add_placeholder_rows
from halfstar.functions.validity import PAIR_KEYS, has_pair_keys, is_valid_rating
from halfstar.plans.joins import KeyDistribution, lookup_join
from halfstar.plans.scratch import materialize_if_large
from halfstar.plans.sizes import estimate_partition_count
from halfstar.session import settings


def count_quality_issues(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (problem, n_rows, row_share) for eight data quality issues in the raw history. A row may have several."""
    copies = F.col("copies")
    pair_rows = F.col("pair_rows")
    rating = F.col("rating")
    item_id = F.col("item_id")
    distinct_rows = history.groupBy(*PAIR_KEYS, "rating", "rated_at").agg(
        F.count("*").alias("copies")
    )
    pairs = distinct_rows.groupBy(*PAIR_KEYS).agg(
        F.sum(copies).alias("pair_rows"),
        F.sum(copies - 1).alias("repeated_row"),
        _sum_if(copies, rating.isNull()).alias("null_rating"),
        _sum_if(copies, F.col("rated_at").isNull()).alias("null_time"),
        _sum_if(copies, rating.isNotNull() & ~is_valid_rating(rating)).alias(
            "out_of_range"
        ),
    )
    known_items = catalog.select("item_id", F.lit(True).alias("known"))
    items = (
        history.filter(item_id.isNotNull())
        .groupBy("item_id")
        .count()
        .join(known_items, "item_id", "left")
    )
    issue_exprs = {
        "null_user": _sum_if(pair_rows, F.col("user_id").isNull()),
        "null_item": _sum_if(pair_rows, item_id.isNull()),
        "null_rating": F.sum("null_rating"),
        "null_time": F.sum("null_time"),
        "out_of_range": F.sum("out_of_range"),
        "unknown_item": items.agg(
            _sum_if(F.col("count"), F.col("known").isNull())
        ).scalar(),
        "repeated_row": F.sum("repeated_row"),
        "repeated_pair": _sum_if(pair_rows - 1, has_pair_keys()),
    }
    totals = pairs.agg(
        F.sum(pair_rows).alias("n_total"),
        *[F.zeroifnull(count).alias(name) for name, count in issue_exprs.items()]
    )
    # The grouping keys are nearly unique, so only more shuffle partitions keep the aggregation hash tables small.
    with settings(
        history.sparkSession,
        {"spark.sql.shuffle.partitions": str(estimate_partition_count(history))},
    ):
        totals = materialize_if_large(totals)
    counts = totals.select(
        "n_total",
        explode_variants(
            "problem", {name: {"n_rows": F.col(name)} for name in issue_exprs}
        ),
    )
    return counts.select(
        "problem", "n_rows", F.try_divide("n_rows", "n_total").alias("row_share")
    )


def count_cold_starts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count test rows and train/test leakage for all four combinations of user and item seen or unseen in training."""
    train_keys_by_flag = {
        "leaked": train.select(*PAIR_KEYS).distinct(),
        "user_seen": materialize_if_large(train.select("user_id").distinct()),
        "item_seen": materialize_if_large(train.select("item_id").distinct()),
    }
    flagged = test
    for flag, keys in train_keys_by_flag.items():
        flagged = lookup_join(
            flagged,
            keys.withColumn(flag, F.lit(True)),
            KeyDistribution(test, keys.columns),
        ).fillna({flag: False})
    cases = "inline(array((true, true), (true, false), (false, true), (false, false))) AS (user_seen, item_seen)"
    return (
        add_placeholder_rows(flagged, F.expr(cases))
        .groupBy("user_seen", "item_seen")
        .agg(
            F.count("user_id").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items"),
            F.count_if("leaked").alias("n_leaked"),
        )
    )


def _sum_if(value: Column, condition: Column) -> Column:
    return F.sum(F.when(condition, value))
