"""Tests for readers and writers. The malformed lines are synthetic test data."""

import json
import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from halfstar.sources.files import matching_paths
from halfstar.sources.rating_files import parse_rating_lines, read_ratings
from halfstar.sources.reports import read_report, get_latest_report_path, write_report
from halfstar.sources.sheets import (
    parse_sheet_lines,
    get_rated_entries,
    read_sheet,
    get_unrated_entries,
)
from halfstar.sources.versioned import VersionedFolder
from tests.build import create_df, write_lines
from tests.compare import assert_rows_equal

MALFORMED = ("malformed", None, None, None)

RATING_LINES = {
    "196\t242\t3\t881250949": ("ok", 196, 242, 3.0),
    "196\t242\t3.5": ("ok", 196, 242, 3.5),
    " +007 \t\x00-2\x1f\t 05.0 ": ("ok", 7, -2, 5.0),
    '1\t2\t1\t"stray\t\t' + "x" * 50_000: ("ok", 1, 2, 1.0),
    "9223372036854775807\t-9223372036854775808\t4": ("ok", 2**63 - 1, -(2**63), 4.0),
    "0" * 40 + "1\t2\t4": ("ok", 1, 2, 4.0),
    "1\t2\t5.01": ("out_of_range", 1, 2, 5.01),
    "1\t2\t-3": ("out_of_range", 1, 2, -3.0),
    "9223372036854775808\t2\t4": MALFORMED,
    "": MALFORMED,
    "1\t2": MALFORMED,
    "\t1\t2\t3": MALFORMED,
    "1,2,3": MALFORMED,
    "1.0\t2\t3": MALFORMED,
    "1 1\t2\t3": MALFORMED,
    "1\t2\t3.": MALFORMED,
    "1\t2\t3d": MALFORMED,
    "1\t2\t3e0": MALFORMED,
    "1\t2\tNaN": MALFORMED,
    '"1"\t2\t3': MALFORMED,
    "１\t2\t3": MALFORMED,
    "1\t2\t3\N{NO-BREAK SPACE}": MALFORMED,
    "1\t2\t3\N{LINE SEPARATOR}": MALFORMED,
}

SHEET_LINES = {
    "1,Alpha (1995),": (1, "Alpha (1995)", None, False),
    "2,Beta (1995),5": (2, "Beta (1995)", 5.0, False),
    " 3 , Gamma ,  ": (3, "Gamma", None, False),
    "4,Delta, The (1995),": (4, "Delta", None, True),
    "5,Echo, The (1995),4": (5, "Echo", None, True),
    '6,"Fox, The (1995)",4': (6, "Fox, The (1995)", 4.0, False),
    '7, "Say ""Golf"", Twice" ,"2.5"': (7, 'Say "Golf", Twice', 2.5, False),
    "8,Hotel": (8, "Hotel", None, True),
    "9,,": (9, None, None, False),
    "10,India,6": (10, "India", None, True),
    "11,Juliett,good": (11, "Juliett", None, True),
    "12,E\N{COMBINING ACUTE ACCENT}clair \\,1": (
        12,
        "E\N{COMBINING ACUTE ACCENT}clair \\",
        1.0,
        False,
    ),
    '13,"' + 'a""' * 20_000 + '",': (13, 'a"' * 20_000, None, False),
    "id,title,rating": (None, "title", None, True),
}


def test_read_ratings_returns_one_row_per_line(spark, tmp_path):
    parsed = read_ratings(spark, write_lines(tmp_path / "ratings.tsv", RATING_LINES))
    assert_rows_equal(
        parsed.drop("source_file"),
        [(line, *expected) for line, expected in RATING_LINES.items()],
    )
    assert parsed.first().source_file.endswith("/ratings.tsv")


def _reference_parse_line(line: str) -> tuple:
    fields = [field.strip("".join(map(chr, range(33)))) for field in line.split("\t")][
        :3
    ]
    if not re.fullmatch(
        r"[+-]?\d+\t[+-]?\d+\t[+-]?\d+(\.\d+)?", "\t".join(fields), re.ASCII
    ):
        return MALFORMED
    user = int(fields[0])
    item = int(fields[1])
    rating = float(fields[2])
    if not all(-(2**63) <= value < 2**63 for value in (user, item)):
        return MALFORMED
    return "ok" if 1 <= rating <= 5 else "out_of_range", user, item, rating


_FIELD = st.from_regex(
    r"[\x00-\x21\x7f]{0,2}[+-]?[0-9]{0,20}(\.[0-9]{0,2})?[\x00-\x21\x7f]{0,2}",
    fullmatch=True,
)


@settings(max_examples=25, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(_FIELD | st.just("4"), min_size=2, max_size=4).map("\t".join),
        min_size=10,
        max_size=30,
    )
)
def test_line_parser_matches_python_reference(spark, lines):
    parsed = parse_rating_lines(create_df(spark, zip(lines), "raw_line string"))
    assert_rows_equal(parsed, [(line, *_reference_parse_line(line)) for line in lines])


def test_read_sheet_skips_only_blank_lines(spark, tmp_path):
    path = write_lines(tmp_path / "sheet.csv", ["", *SHEET_LINES, " \t "])
    assert_rows_equal(read_sheet(spark, path), SHEET_LINES.values())


def test_unrated_entries_exclude_items_rated_on_any_line(spark):
    lines = [
        "1,Rated,4",
        "1,Rated,4",
        "1,Listed Again,",
        "2,Zulu,",
        "2,Yankee,",
        "2,,",
        "3,Broken,nine",
        "x,No Id,",
    ]
    sheet = parse_sheet_lines(create_df(spark, zip(lines), "raw_line string"))
    assert_rows_equal(get_rated_entries(sheet, user_id=5), [(5, 1, 4.0)] * 2)
    assert_rows_equal(
        get_unrated_entries(sheet, user_id=5), [(5, 2, "Yankee"), (5, 3, "Broken")]
    )


def test_write_report_preserves_nulls_and_replaces_previous_report(spark, tmp_path):
    write_report(create_df(spark, [(1, None)], "movies"), str(tmp_path))
    (report_file,) = [path for path in tmp_path.rglob("*.json") if path.stat().st_size]
    assert json.loads(report_file.read_text()) == {"item_id": 1, "title": None}
    assert get_latest_report_path(spark, str(tmp_path)) == str(report_file.parent)
    write_report(create_df(spark, [(2, "Second")], "movies"), str(tmp_path))
    assert_rows_equal(read_report(spark, str(tmp_path)), [(2, "Second")])


def test_partial_write_is_not_visible_to_readers(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "with [glob] symbols"))
    folder.replace(first=spark.range(1), second=spark.range(1))
    with pytest.raises(PySparkException, match="power cut"):
        folder.replace(
            first=spark.range(5),
            second=spark.range(1).select(F.raise_error("power cut").cast("long")),
        )
    assert_rows_equal(folder.read("first"), [(0,)])
    folder.replace(first=spark.range(2), second=spark.range(2))
    assert_rows_equal(folder.read("first"), [(0,), (1,)])


def test_append_is_idempotent_per_label(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for label in ("monday", "tuesday", "monday"):
        folder.append(label, rows=spark.range(1))
    assert folder.read("rows").count() == 2


def test_superseded_versions_are_listed_and_retained(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.append("early", rows=spark.range(1))
    folder.replace(rows=spark.range(1))
    folder.append("late", rows=spark.range(1))
    (old_version,) = folder.superseded()
    assert old_version.label == "early" and Path(old_version.path).exists()


def test_commit_file_listing_is_bounded_with_many_versions(
    spark, tmp_path, monkeypatch
):
    listed_counts = []

    def spy_matching_paths(*args) -> list[str]:
        paths = matching_paths(*args)
        listed_counts[-1] += len(paths)
        return paths

    monkeypatch.setattr("halfstar.sources.versioned.matching_paths", spy_matching_paths)
    for number in range(1, 1099):
        version_dir = (
            tmp_path / f"0000/{number // 100:02d}/{number:08d}-from1-00000000-old"
        )
        version_dir.mkdir(parents=True)
        (version_dir / "_COMMITTED").touch()
    folder = VersionedFolder(spark, str(tmp_path))
    for _ in range(3):
        listed_counts.append(0)
        folder.extend("new", rows=spark.range(1))
    assert max(listed_counts) < 120
    assert [version.number for version in folder.live_versions()] == [
        1098,
        1099,
        1100,
        1101,
    ]


def test_versioned_folder_raises_on_missing_data_or_invalid_label(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.read("rows")
    with pytest.raises(ValueError, match="label"):
        folder.append("../outside", rows=spark.range(1))
