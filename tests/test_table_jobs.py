"""Tests for the recommendation release, catalog merge and starter sheet jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from halfstar.jobs import release
from halfstar.jobs.movies import run_catalog_merge
from halfstar.jobs.queries import (
    catalog_merge_job,
    recommendation_release_job,
    starter_sheet_job,
)
from halfstar.operators.movies.starters import select_starter_movies
from halfstar.sources.datasets import load, load_train
from halfstar.sources.sheets import read_sheet
from halfstar.sources.versioned import VersionedFolder
from tests.build import at, append_to_table, read_valid_ratings, write_data_dir
from tests.compare import assert_rows_equal
from tests.tiny import TRAIN, to_rating_rows


def test_release_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    invalid_change = (3, 1, 1, "skip", None, at(), at())
    data_dir = write_data_dir(
        tmp_path / "data",
        ratings=to_rating_rows([(1, 1, 4.0), (2, 1, 2.0), (2, 2, 2.0)]),
        rating_changes=[
            (1, 1, 2, "rate", 4.0, at(), at()),
            (2, 2, 1, "remove", None, at(), at()),
            invalid_change,
            invalid_change,
        ],
        movies=[(1, "A"), (2, "B")],
    )
    release_dir = str(tmp_path / "releases")
    damping = 0.5**0.0625
    expected = [
        (1, 2, "B", "left", 1, None, 4 * damping, None),
        (2, 1, "A", "entered", None, 1, None, 2 * damping),
    ]
    assert_rows_equal(
        recommendation_release_job(spark, data_dir, release_dir), expected
    )
    files = sorted(Path(release_dir).rglob("*"))
    assert_rows_equal(
        recommendation_release_job(spark, data_dir, release_dir), expected
    )
    assert sorted(Path(release_dir).rglob("*")) == files

    append_to_table(data_dir, "movies", [(3, "C")])
    failing_tables = {
        "lists": spark.range(1),
        "ratings": spark.range(1).selectExpr("int(raise_error('power cut')) AS id"),
    }
    monkeypatch.setattr(release, "_release_tables", lambda *_: failing_tables)
    with pytest.raises(Exception, match="power cut"):
        recommendation_release_job(spark, data_dir, release_dir)
    assert_rows_equal(
        release.read_release(spark, release_dir), [(2, 1, 1, "A", 2 * damping)]
    )
    assert_rows_equal(
        release.read_release(spark, release_dir, "quarantine"), [invalid_change]
    )
    assert release.read_release(spark, release_dir, "ratings").count() == 3


def test_catalog_merge_deduplicates_titles_and_is_idempotent(spark, tmp_path):
    titles = [
        "Amélie (2001)",
        " AMÉLIE\t (2001)\n",
        "Amelie (2001)",
        "Straße",
        "STRASSE",
        None,
        " ",
        " ",
    ]
    ratings = [
        (1, 0, 5.0),
        (1, 1, 2.0),
        (1, 1, 2.0),
        (2, 4, 1.0),
        (2, 99, 3.0),
        (2, 0, 9.0),
    ]
    data_dir = write_data_dir(
        tmp_path / "data", movies=enumerate(titles), ratings=to_rating_rows(ratings)
    )
    unmerged = [(item, item, titles[item], 1, 0, 0, None) for item in (2, 5, 6, 7)]
    merged = [
        (0, 0, 1, 3, 3.0),
        (1, 0, 2, 3, 3.0),
        (3, 3, 0, 1, 1.0),
        (4, 3, 1, 1, 1.0),
    ]
    expected = [
        (item, canonical_id, titles[canonical_id], 2, *stats)
        for item, canonical_id, *stats in merged
    ]
    assert_rows_equal(
        catalog_merge_job(spark, data_dir, str(tmp_path / "once")), expected + unmerged
    )

    first_run, second_run = (
        VersionedFolder(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    assert_rows_equal(
        first_run.read("ratings"),
        to_rating_rows(
            [(1, 0, 5.0), (1, 0, 2.0), (1, 0, 2.0), (2, 3, 1.0), (2, 99, 3.0)]
        ),
    )
    run_catalog_merge(
        spark,
        f"{first_run.latest().path}/movies",
        f"{first_run.latest().path}/ratings",
        second_run.path,
    )
    for table in ("movies", "ratings"):
        assert_rows_equal(second_run.read(table), first_run.read(table))


def test_starter_sheet_lists_selected_movies_first_and_reads_back_unrated(
    spark, tmp_path
):
    movies = [
        (1, 'Say "A", then\nB'),
        (2, None),
        (3, ",4"),
        (4, '"'),
        (5, " E "),
        (6, ""),
    ]
    data_dir = write_data_dir(
        tmp_path / "data", ratings=to_rating_rows(TRAIN), movies=movies
    )
    sheet_dir = tmp_path / "sheet"
    coverage = [
        (1, 3, 3, 0.75),
        (5, 1, 1, 1.0),
        (2, 0, 0, 1.0),
        (3, 2, 0, 1.0),
        (4, 1, 0, 1.0),
        (6, 0, 0, 1.0),
    ]
    expected = [
        (rank, item, dict(movies)[item], *stats)
        for rank, (item, *stats) in enumerate(coverage, 1)
    ]
    assert_rows_equal(starter_sheet_job(spark, data_dir, str(sheet_dir)), expected)
    lines = [
        line
        for part in sorted(sheet_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]
    assert [line[0] for line in lines] == list("152346")
    titles = ['Say "A", then B', None, ",4", '"', "E", None]
    assert_rows_equal(
        read_sheet(spark, str(sheet_dir)),
        [(item, title, None, False) for item, title in enumerate(titles, 1)],
    )


@pytest.mark.parametrize(
    ("folder", "shortlist"), [("small_dir", 256), ("awkward_dir", 6), ("empty_dir", 2)]
)
def test_starter_movies_match_greedy_max_coverage_reference(
    spark, request, folder, shortlist
):
    data_dir = request.getfixturevalue(folder)
    liked = read_valid_ratings(data_dir).query("rating >= 4")
    catalog = pq.read_table(f"{data_dir}/movies.parquet")
    fans_by_item = {
        item: set(liked.user_id[liked.item_id == item])
        for item in sorted(catalog["item_id"].to_pylist())
    }
    all_fans, covered, expected = set().union(*fans_by_item.values()), set(), []
    while fans_by_item and len(expected) < 20:
        item = max(
            fans_by_item, key=lambda candidate: len(fans_by_item[candidate] - covered)
        )
        n_new, covered = len(fans_by_item[item] - covered), covered | fans_by_item[item]
        expected.append(
            (
                len(expected) + 1,
                item,
                len(fans_by_item.pop(item)),
                n_new,
                len(covered) / len(all_fans),
            )
        )
    starter_movies = select_starter_movies(
        load_train(spark, data_dir),
        load(spark, data_dir, "movies"),
        shortlist=shortlist,
    )
    assert_rows_equal(starter_movies.drop("title"), expected)
