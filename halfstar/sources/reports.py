"""Versioned JSON reports. Each run commits a new version, so readers never see a partial write."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.versioned import VersionedFolder


def write_report(records: DataFrame, path: str) -> None:
    """Write a new report version as JSON Lines, including null fields."""
    VersionedFolder(
        records.sparkSession, path, "json", ignoreNullFields="false"
    ).replace("report", records=records)


def get_latest_report_path(spark: SparkSession, path: str) -> str | None:
    """Return the directory containing the latest committed report's JSON files, or None if there is no report."""
    latest = VersionedFolder(spark, path).latest()
    return latest and f"{latest.path}/records"


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of the latest committed report."""
    return VersionedFolder(spark, path, "json").read("records")
