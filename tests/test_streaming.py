"""Tests that streaming results are unaffected by input order, batching, redelivery and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.jobs.statistics import follow_statistics
from halfstar.operators.prediction.model import BaselineModel
from halfstar.operators.statistics.means import profile
from halfstar.session import DEFAULT_CONF, settings
from halfstar.sources.reports import read_report
from halfstar.sources.versioned import VersionedFolder
from halfstar.streaming import queries, sql
from halfstar.streaming.activity import DailyRatings
from halfstar.streaming.feeds import read_dataset_stream
from halfstar.streaming.outputs import BatchTables
from halfstar.streaming.ratings import LiveMeans, LiveRatings
from halfstar.streaming.scoring import RequestScorer
from halfstar.streaming.statistics import RatingStatistics
from tests.awkward import generate_edge_case_tables
from tests.build import at, append_to_table, create_df, write_data_dir, write_lines
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.costs import track_rows_scanned
from tests.parallel import run_selected_checks
from tests.tiny import TRAIN, to_rating_lines, to_rating_rows

STREAMING_QUERIES = [name for name in vars(queries) if name.startswith("stream_")]


def _check_in_three_batches(spark, tmp_path, name: str) -> None:
    tables = generate_edge_case_tables(seed=1)
    stream_inputs = {
        table: tables.pop(table) for table in ("rating_changes", "score_requests")
    }
    data_dir = write_data_dir(tmp_path / "data", **tables)
    for rows in stream_inputs.values():
        random.Random(2).shuffle(rows)
    for batch_index in range(3):
        for table, rows in stream_inputs.items():
            append_to_table(data_dir, table, rows[batch_index::3])
        result = getattr(queries, name)(spark, data_dir, str(tmp_path / "job"))
    assert_matches_sql(result, getattr(sql, name.upper()), data_dir)


@pytest.fixture(scope="module")
def delivery_checks(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")
    return run_selected_checks(
        request, lambda name: _check_in_three_batches(spark, base_dir / name, name)
    )


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_matches_sql_with_out_of_order_input_and_restarts(delivery_checks, name):
    delivery_checks[name].result()


@pytest.mark.parametrize(
    "commits", [False, True], ids=["before the commit", "after the commit"]
)
def test_batch_is_applied_exactly_once_after_crash(spark, tmp_path, commits):
    class FailingLiveMeans(LiveMeans):
        def apply(self, batch, batch_id):
            if commits:
                super().apply(batch, batch_id)
            raise OSError("power cut")

    def run_job(job_class):
        job = job_class(spark, str(tmp_path / "job"))
        return (
            job.start(read_dataset_stream(spark, str(tmp_path), "rating_changes"))
            .wait()
            .result()
        )

    append_to_table(
        tmp_path,
        "rating_changes",
        [(1, 1, 1, "rate", 2.0, at(), at()), (2, 1, 2, "rate", 3.0, at(), at())],
    )
    with settings(spark, DEFAULT_CONF):
        run_job(LiveMeans)
        append_to_table(
            tmp_path,
            "rating_changes",
            [(3, 1, 1, "rate", 5.0, at(), at()), (4, 2, 1, "rate", 4.0, at(), at())],
        )
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_job(FailingLiveMeans)
        expected = [
            ("user", 1, 2, 4.0),
            ("user", 2, 1, 4.0),
            ("item", 1, 2, 4.5),
            ("item", 2, 1, 3.0),
        ]
        assert_rows_equal(run_job(LiveMeans), expected)


def test_invalid_changes_are_quarantined(spark, tmp_path):
    invalid_changes = [
        (2, 1, 1, "skip", 3.0, at(), at()),
        (3, 1, 1, "rate", None, at(), at()),
        (4, 1, 1, None, 3.0, None, at()),
    ]
    append_to_table(
        tmp_path,
        "rating_changes",
        [(1, 1, 1, "remove", 9.0, at(), at()), *invalid_changes, *invalid_changes],
    )
    job = (
        LiveRatings(spark, str(tmp_path / "job"))
        .start(read_dataset_stream(spark, str(tmp_path), "rating_changes"))
        .wait()
    )
    assert_rows_equal(job.result(), [(1, 1, 1, at(), True, None)])
    assert_rows_equal(job.quarantine(), invalid_changes)


def test_late_events_are_written_to_side_output_once(spark, tmp_path):
    on_time_event = (1, 1, 1, "rate", 4.0, at(), at(days=1))
    late_event = (2, 1, 1, "rate", 1.0, at(), at(days=1, microseconds=1))
    job = DailyRatings(spark, str(tmp_path / "job"))
    for _ in range(2):
        append_to_table(tmp_path, "rating_changes", [on_time_event, late_event])
        job.start(read_dataset_stream(spark, str(tmp_path), "rating_changes")).wait()
    assert_rows_equal(job.result(), [(at().date(), 1, 1, 4.0)])
    assert_rows_equal(job.late_votes().select("change_id"), [(2,)])


def test_job_with_trigger_interval_stays_active(spark, tmp_path):
    append_to_table(tmp_path, "score_requests", [(1, 1, 1, at())])
    job = RequestScorer(spark, str(tmp_path / "job"), interval="100 milliseconds")
    job.start(
        read_dataset_stream(spark, str(tmp_path), "score_requests"),
        BaselineModel.fit_now(create_df(spark, TRAIN)),
    )
    try:
        job.queries[0].processAllAvailable()
        append_to_table(tmp_path, "score_requests", [(2, None, None, at())])
        job.queries[0].processAllAvailable()
        assert job.queries[0].isActive
    finally:
        job.stop()
    assert_rows_equal(
        job.result(), [(1, 1, 1, 4.325, 4.325), (2, None, None, 8.75, None)]
    )


def test_report_updates_as_new_files_arrive(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = RatingStatistics(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    assert_rows_equal(
        follow_statistics(spark, str(input_dir), job.output_dir).select("n_ratings"),
        [(0,), (0,)],
    )
    # The malformed line is synthetic test data.
    write_lines(input_dir / "first.tsv", [*to_rating_lines(TRAIN[:5]), "garbled"])
    follow_statistics(spark, str(input_dir), job.output_dir)
    assert read_report(spark, job.report_path).first().n_ratings == 5
    write_lines(input_dir / "second.tsv", to_rating_lines(TRAIN[5:]))
    for _ in range(2):
        assert_rows_equal(
            follow_statistics(spark, str(input_dir), job.output_dir),
            profile(create_df(spark, TRAIN)),
        )
    assert read_report(spark, job.report_path).first().n_ratings == 12
    assert_rows_equal(
        job.quarantine().select("raw_line", "status"), [("garbled", "malformed")]
    )


def test_compaction_preserves_table_contents(spark, tmp_path):
    tables = BatchTables(
        spark, str(tmp_path), {"latest": ["item_id"], "log": []}, compact_after=2
    )
    batches = [[(1, "a"), (2, "b")], [(1, "c")], [(3, "d")], [(2, None)]]
    for batch_id in (0, 1, 1, 2, 2, 3):
        batch_df = create_df(spark, batches[batch_id], "movies")
        tables.commit(batch_id, latest=batch_df, log=batch_df)
    assert_rows_equal(tables.read("latest"), [(1, "c"), (2, None), (3, "d")])
    assert_rows_equal(tables.read("log"), [row for batch in batches for row in batch])


def test_compaction_skips_older_larger_versions(spark, tmp_path):
    tables = BatchTables(spark, str(tmp_path), {"ids": ["id"]}, compact_after=2)
    for batch_id in range(7):
        tables.commit(
            batch_id, ids=spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
    live_versions = VersionedFolder(spark, str(tmp_path)).live_versions()
    assert [(version.first, version.number) for version in live_versions] == [
        (1, 4),
        (5, 6),
        (7, 7),
    ]
    assert_rows_equal(tables.read("ids"), zip(range(7)))


@pytest.mark.parametrize(
    "name",
    [
        "stream_user_item_means",
        "stream_request_feedback",
        "stream_user_recommendations",
    ],
)
def test_single_row_batch_avoids_full_history_scan(spark, tmp_path, name):
    pairs = [(n // 5, n % 5 + n % 7) for n in range(40_000)]
    changes = [
        (n, *pair, "rate", 3.0, at(minutes=n), at()) for n, pair in enumerate(pairs)
    ]
    data_dir = write_data_dir(
        tmp_path / "data",
        ratings=[(*pair, 4.0, None) for pair in pairs],
        rating_changes=changes,
    )
    with settings(spark, {"parquet.page.row.count.limit": "200"}):
        getattr(queries, name)(spark, data_dir, str(tmp_path / "job"))
    append_to_table(data_dir, "rating_changes", [(-1, 9, 9, "rate", 5.0, at(), at())])
    with track_rows_scanned(spark) as scanned:
        getattr(queries, name)(spark, data_dir, str(tmp_path / "job"))
    assert 0 < scanned() < len(pairs) / 10


def test_resumed_recommendation_stream_uses_original_ratings_snapshot(spark, tmp_path):
    changes = [(1, 4, 3, "rate", 5.0, at(), at()), (2, 6, 2, "rate", 4.0, at(), at())]
    data_dir = write_data_dir(
        tmp_path / "data", ratings=to_rating_rows(TRAIN), rating_changes=changes[:1]
    )
    queries.stream_user_recommendations(spark, data_dir, str(tmp_path / "job"))
    append_to_table(data_dir, "ratings", [(6, 1, 1.0, None)])
    append_to_table(data_dir, "rating_changes", changes[1:])
    resumed = queries.stream_user_recommendations(
        spark, data_dir, str(tmp_path / "job")
    )
    unchanged_dir = write_data_dir(
        tmp_path / "unchanged", ratings=to_rating_rows(TRAIN), rating_changes=changes
    )
    assert_matches_sql(resumed, sql.STREAM_USER_RECOMMENDATIONS, unchanged_dir)
