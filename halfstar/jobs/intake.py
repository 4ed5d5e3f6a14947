"""Validation of raw input files before a job uses them."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.validity import PAIR_KEYS
from halfstar.operators.quality.checks import check_row_count, raise_on_violations
from halfstar.plans.joins import lookup_join
from halfstar.plans.scratch import materialize
from halfstar.sources.rating_files import (
    MALFORMED,
    OK,
    OUT_OF_RANGE,
    get_valid_ratings,
    read_ratings,
    get_rejected_lines,
    select_raw_lines,
)
from halfstar.sources.sheets import parse_sheet_lines
from halfstar.sources.versioned import VersionedFolder

REPEATED_PAIR = "repeated_pair"

_log = logging.getLogger(__name__)


class InputReader:
    """Reads a job's inputs, parsing each only once, and tracks the rejected lines."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._rejects: list[DataFrame] = []

    def ratings(self, path: str, expected_lines: int | None) -> DataFrame:
        """Read ratings files and return the valid ratings."""
        raw_line_if_invalid = F.when(F.col("status") != OK, F.col("raw_line"))
        parsed = read_ratings(self._spark, path).withColumn(
            "raw_line", raw_line_if_invalid
        )
        return get_valid_ratings(self._admit(parsed, path, expected_lines))

    def test_ratings(self, path: str, expected_lines: int | None) -> DataFrame:
        """Like `ratings`, but reject all lines of a duplicated user-item pair, as its ground truth is ambiguous."""
        parsed = self._admit(read_ratings(self._spark, path), path, expected_lines)
        valid = get_valid_ratings(parsed, "source_file", "raw_line")
        duplicates = materialize(valid.groupBy(*PAIR_KEYS).count().filter("count > 1"))
        self._reject(
            lookup_join(valid, duplicates, PAIR_KEYS, "left_semi").withColumn(
                "status", F.lit(REPEATED_PAIR)
            )
        )
        return lookup_join(
            get_valid_ratings(parsed), duplicates, PAIR_KEYS, "left_anti"
        )

    def sheet(self, path: str, expected_lines: int | None) -> DataFrame:
        """Read all rows of a personal rating sheet. Malformed lines are reported but may still yield a candidate."""
        parsed = parse_sheet_lines(select_raw_lines(self._spark.read.text(path)))
        if expected_lines is not None:
            check_row_count(
                self._spark.read.text(path), expected_lines, strict=True, name=path
            )
        return self._admit(
            parsed.withColumn(
                "status", F.when(F.col("malformed"), MALFORMED).otherwise(OK)
            ),
            path,
            None,
        )

    def finish(self, quarantine_path: str | None, *, strict: bool) -> None:
        """Quarantine the rejected lines, or log their count. With `strict`, raise on any except out-of-range lines."""
        rejects = reduce(DataFrame.unionByName, self._rejects)
        if quarantine_path:
            VersionedFolder(self._spark, quarantine_path).replace(lines=rejects)
        elif n_rejects := rejects.count():
            _log.warning(
                "%d lines were rejected; give a quarantine path to keep them", n_rejects
            )
        if strict:
            raise_on_violations(
                rejects.filter(F.col("status") != OUT_OF_RANGE),
                "The input has malformed or repeated lines",
            )

    def _admit(
        self, parsed: DataFrame, path: str, expected_lines: int | None
    ) -> DataFrame:
        parsed = materialize(parsed)
        if expected_lines is not None:
            check_row_count(parsed, expected_lines, strict=True, name=path)
        self._reject(get_rejected_lines(parsed))
        return parsed

    def _reject(self, lines: DataFrame) -> None:
        self._rejects.append(lines.select("source_file", "raw_line", "status"))


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Return (source_file, raw_line, status) for the lines rejected by a job's latest run."""
    return VersionedFolder(spark, quarantine_path).read("lines")
