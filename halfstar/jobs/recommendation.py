"""Personal recommendation job: recommend movies based on a user's rating sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scoring import DEFAULT_TOP_K
from halfstar.jobs.intake import InputReader
from halfstar.operators.recommendation.lists import as_arrays, lists_for_sheet
from halfstar.plans.scratch import materialize
from halfstar.sources.reports import write_report
from halfstar.sources.sheets import SHEET_USER_ID


def run_recommendation(
    spark: SparkSession,
    ratings_path: str,
    sheet_path: str,
    report_path: str | None = None,
    *,
    quarantine_path: str | None = None,
    expected_rating_lines: int | None = None,
    expected_sheet_lines: int | None = None,
    strict: bool = False,
    user_id: int = SHEET_USER_ID,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Train on the ratings files plus the sheet, then publish and return its top `k` unrated movies for both lists.

    The sheet's ratings are added to any existing ratings for `user_id`. Raises `DataCheckError` if an input has an
    unexpected line count or, with `strict`, contains a malformed line.
    """
    reader = InputReader(spark)
    ratings = reader.ratings(ratings_path, expected_rating_lines)
    sheet = reader.sheet(sheet_path, expected_sheet_lines)
    reader.finish(quarantine_path, strict=strict)
    recommendations = materialize(lists_for_sheet(ratings, sheet, user_id, k))
    if report_path:
        write_report(
            recommendations.agg(F.lit(user_id).alias("user_id"), *as_arrays()),
            report_path,
        )
    return recommendations
