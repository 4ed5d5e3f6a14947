"""Personal rating sheets: headerless lines of `id,title,rating`, with the rating left empty for unseen movies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.reshape import evaluate_once
from halfstar.functions.text import parse_decimal, parse_integer, strip_padding
from halfstar.functions.validity import is_valid_rating
from halfstar.sources.rating_files import select_raw_lines

# Default user ID for the sheet's owner.
SHEET_USER_ID = 944

# Possessive quantifiers keep matching linear and avoid stack overflows on long titles.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA_PATTERN = (
    rf"([\x00-\x20]*+{_QUOTED_FIELD_PATTERN}[\x00-\x20]*+|[^,]*+),"
)


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """One row per non-blank line of the files at `path`: item_id, title, rating and malformed."""
    return parse_sheet_lines(select_raw_lines(spark.read.text(path))).drop(
        "source_file", "raw_line"
    )


def parse_sheet_lines(lines: DataFrame) -> DataFrame:
    """Add item_id, title, rating and malformed to the non-blank rows of a table with a `raw_line` column.

    A sound line has exactly three fields: an integer, a title, and nothing or a rating on the scale. Any other is
    malformed; it keeps what can be read of its id and title, but never a rating.
    """
    fields = F.regexp_extract_all(
        F.concat("raw_line", F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN)
    )
    non_blank_lines = lines.filter(strip_padding(F.col("raw_line")) != "")
    split_lines = non_blank_lines.select(
        "*", evaluate_once(_fields=F.transform(fields, _unquote))
    )
    item_id = parse_integer(F.get("_fields", 0))
    raw_rating = F.get("_fields", 2)
    is_valid = (
        (F.size("_fields") == 3)
        & item_id.isNotNull()
        & ((raw_rating == "") | is_valid_rating(parse_decimal(raw_rating)))
    )
    return split_lines.select(
        *lines.columns,
        item_id.alias("item_id"),
        F.nullif(F.get("_fields", 1), F.lit("")).alias("title"),
        F.when(is_valid, parse_decimal(raw_rating)).alias("rating"),
        (~is_valid).alias("malformed"),
    )


def get_rated_entries(sheet: DataFrame, user_id: int = SHEET_USER_ID) -> DataFrame:
    """Return the sheet's rated entries as (user_id, item_id, rating), including duplicates."""
    return sheet.filter("rating IS NOT NULL").select(
        F.lit(user_id).cast("long").alias("user_id"), "item_id", "rating"
    )


def get_unrated_entries(sheet: DataFrame, user_id: int = SHEET_USER_ID) -> DataFrame:
    """Return one (user_id, item_id, title) row per item with no rating on any line, using its minimum title."""
    items = sheet.filter("item_id IS NOT NULL").groupBy("item_id")
    items = items.agg(
        F.min("title").alias("title"), F.count("rating").alias("n_ratings")
    )
    return items.filter("n_ratings = 0").select(
        F.lit(user_id).cast("long").alias("user_id"), "item_id", "title"
    )


def format_unrated_line() -> Column:
    """Format `item_id` and `title` as an unrated sheet line, replacing line breaks in the title with spaces."""
    title = F.replace(
        F.translate(F.coalesce("title", F.lit("")), "\r\n", "  "),
        F.lit('"'),
        F.lit('""'),
    )
    return F.concat(F.col("item_id").cast("string"), F.lit(',"'), title, F.lit('",'))


def _unquote(field: Column) -> Column:
    text = strip_padding(field)
    unquoted = F.replace(
        text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        text.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), strip_padding(unquoted)
    ).otherwise(text)
