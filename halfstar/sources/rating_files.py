"""Parsing of raw ratings files: headerless, unquoted TSV with user id, item id and rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.reshape import evaluate_once
from halfstar.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from halfstar.functions.validity import is_valid_rating

OK = "ok"
MALFORMED = "malformed"
OUT_OF_RANGE = "out_of_range"

_FIELD_TYPES = {"user_id": "long", "item_id": "long", "rating": "double"}
# Spaces and all control characters except tab. Spark's numeric casts trim them.
_PADDING_PATTERN = r"[\x00-\x08\x0a-\x20]*+"
_LINE_START_PATTERN = rf"\A{_PADDING_PATTERN}{INTEGER_PATTERN}{_PADDING_PATTERN}\t{_PADDING_PATTERN}{INTEGER_PATTERN}{_PADDING_PATTERN}\t{_PADDING_PATTERN}{DECIMAL_PATTERN}{_PADDING_PATTERN}(?:\t|\z)"


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` into one row per line: source_file, raw_line, status, user_id, item_id and rating."""
    return parse_rating_lines(select_raw_lines(spark.read.text(path)))


def select_raw_lines(text_df: DataFrame) -> DataFrame:
    """Select each `raw_line` and its `source_file` from a batch or streaming text source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("raw_line"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add status, user_id, item_id and rating to a DataFrame with a `raw_line` column.

    Fields are trimmed, and those after the third are ignored. A line is malformed, with three null values, unless
    it starts with two integers and a decimal. It is out of range if that decimal is not on the rating scale.
    """
    fields = F.when(
        F.col("raw_line").rlike(_LINE_START_PATTERN),
        F.split("raw_line", "\t", len(_FIELD_TYPES) + 1),
    )
    values = {
        name: F.get("_fields", i).try_cast(dtype)
        for i, (name, dtype) in enumerate(_FIELD_TYPES.items())
    }
    typed = lines.withColumn("_fields", fields).select("*", evaluate_once(**values))
    is_complete = F.expr(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"
    )
    status = (
        F.when(~is_complete, MALFORMED)
        .when(is_valid_rating(F.col("rating")), OK)
        .otherwise(OUT_OF_RANGE)
    )
    return typed.select(
        *lines.columns,
        status.alias("status"),
        *[F.when(is_complete, F.col(name)).alias(name) for name in _FIELD_TYPES],
    )


def get_valid_ratings(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ratings from valid lines, along with `extra_cols`."""
    return parsed.filter(F.col("status") == OK).select(*extra_cols, *_FIELD_TYPES)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines, with their raw text and rejection reason."""
    return parsed.filter(F.col("status") != OK)
