"""Top-k and row numbering without sorting a whole group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.plans.joins import row_salt
from halfstar.plans.scratch import materialize
from halfstar.plans.sizes import n_shares


def top_k(
    df: DataFrame, k: int, by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank` column.

    Spark limits each input partition to `k` rows per group before the shuffle, so a huge group costs no more than a
    small one. If `k` is too large for that optimization, each group is salted and limited per salt value first.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    is_large_k = k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if is_large_k and not by:
        return (
            with_row_numbers(df, order_by)
            .filter(f"place <= {k}")
            .select(*df.columns, F.expr("int(place) AS rank"))
        )
    if is_large_k:
        salted = df.withColumn(
            "_part", F.pmod(row_salt(df), F.lit(math.isqrt(n_shares(df))))
        )
        df = _rank_and_limit(salted, k, [*by, "_part"], order_by).select(*df.columns)
    return _rank_and_limit(
        df if by else df.orderBy(*order_by).limit(k), k, by, order_by
    )


def _rank_and_limit(
    df: DataFrame, k: int, by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(f"rank <= {k}")


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number in `place`, either globally or within each of a small, fixed number of groups.

    Rows are sorted into balanced range partitions, numbered within each partition and materialized to keep the numbers
    stable. Each partition is then offset by the row counts of the preceding ones.
    """
    index_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*by, *order_by).withColumns(index_cols))
    keys = [*by, "_range"]
    sizes = indexed.groupBy(*keys).agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*by).orderBy("_range"))
    offsets = sizes.select(
        *keys, (cumulative_count - F.col("last_serial")).alias("_offset")
    )
    return indexed.join(F.broadcast(offsets), keys).select(
        *df.columns, F.expr("_serial + _offset").alias("place")
    )
