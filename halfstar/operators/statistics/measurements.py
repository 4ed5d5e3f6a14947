"""Summaries of repeated duration measurements. Null and non-finite durations are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.validity import is_finite


def summarize_durations(
    timings: DataFrame, by: Sequence[str], duration_col: str = "duration_us"
) -> DataFrame:
    """Compute the count, min, max, mean and population standard deviation of the durations in each group."""
    duration = _finite_or_null(duration_col)
    return timings.groupBy(*by).agg(
        F.count(duration).alias("n_timings"),
        F.min(duration).alias("min_us"),
        F.max(duration).alias("max_us"),
        F.avg(duration).alias("avg_us"),
        F.stddev_pop(duration).alias("stddev_us"),
    )


def compute_duration_ratio(
    timings: DataFrame,
    by: Sequence[str],
    method: str = "baseline",
    reference_method: str = "global",
    *,
    method_col: str = "method_name",
    duration_col: str = "duration_us",
) -> DataFrame:
    """Compute two methods' mean durations and their ratio, which is null if either is missing or the reference is 0."""
    means = {
        name: F.avg(F.when(F.col(method_col) == name, _finite_or_null(duration_col)))
        for name in (method, reference_method)
    }
    ratio = F.try_divide(means[method], means[reference_method])
    return timings.groupBy(*by).agg(
        *[mean.alias(f"{name}_us") for name, mean in means.items()],
        ratio.alias("ratio"),
    )


def _finite_or_null(col_name: str) -> Column:
    return F.when(is_finite(F.col(col_name)), F.col(col_name))
