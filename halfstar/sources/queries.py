"""Queries over the delivered ratings files and the personal rating sheet in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.datasets import load
from halfstar.sources.rating_files import get_valid_ratings, parse_rating_lines
from halfstar.sources.sheets import (
    parse_sheet_lines,
    get_rated_entries,
    get_unrated_entries,
)


def delivered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings from all delivered files."""
    return get_valid_ratings(parse_rating_lines(load(spark, data_dir, "rating_lines")))


def sheet_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings that the user entered on the sheet."""
    return get_rated_entries(_load_sheet(spark, data_dir))


def sheet_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet's unrated user-item pairs as candidates for scoring."""
    return get_unrated_entries(_load_sheet(spark, data_dir)).select(
        "user_id", "item_id"
    )


def sheet_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles of the sheet's unrated movies, for display in recommendations."""
    return get_unrated_entries(_load_sheet(spark, data_dir)).select("item_id", "title")


def _load_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sheet_lines(load(spark, data_dir, "sheet_lines"))
