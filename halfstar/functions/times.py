"""Date and time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(F.to_date(timestamp_col), "month")


def epoch_micros(timestamp_col: str) -> Column:
    """Return microseconds since the Unix epoch, unaffected by daylight saving time."""
    elapsed = F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    # Casting an interval to long truncates it to whole seconds.
    seconds = elapsed.cast("long")
    fraction = elapsed - seconds * F.expr("INTERVAL 1 SECOND")
    return seconds * 1_000_000 + (fraction * 1_000_000).cast("long")


def hours(n_hours: int) -> Column:
    """Return an interval of `n_hours` hours for timestamp arithmetic."""
    return F.make_dt_interval(hours=F.lit(n_hours))
