"""Tests for appends and upserts to stored ratings."""

import pytest

from halfstar.operators.history.appends import append_ratings, read_training_table
from halfstar.operators.history.queries import append_sheet_ratings
from halfstar.operators.history.versions import CurrentRatings, get_latest_ratings
from tests.build import at, create_df, write_data_dir
from tests.compare import assert_rows_equal


def test_latest_rating_orders_by_timestamp_then_rating(spark):
    history = [
        (1, 1, 5.0, None),
        (1, 1, 2.0, at()),
        (1, 1, 3.0, at()),
        (1, 1, 4.0, at(days=-1)),
        (2, 1, 1.0, None),
    ]
    assert_rows_equal(
        get_latest_ratings(create_df(spark, history, "ratings")),
        [(1, 1, 3.0, at(), 4), (2, 1, 1.0, None, 1)],
    )


def test_append_is_idempotent_and_adds_new_sheets(spark, tmp_path):
    history = [(1, 1, 4.0, None)] * 2
    table_dir = str(tmp_path / "training")
    monday_dir = write_data_dir(
        tmp_path / "monday", ratings=history, sheet_entries=[(1, 1, 4.0), (2, 1, None)]
    )
    tuesday_dir = write_data_dir(
        tmp_path / "tuesday", ratings=history, sheet_entries=[(3, 1, 2.0)]
    )
    for data_dir in (monday_dir, monday_dir, tuesday_dir):
        table = append_sheet_ratings(spark, data_dir, table_dir)
    assert_rows_equal(
        table,
        [
            (1, 1, 4.0, "history"),
            (1, 1, 4.0, "history"),
            (1, 1, 4.0, "sheet"),
            (3, 1, 2.0, "sheet"),
        ],
    )


def test_incremental_append_matches_full_refresh(spark, tmp_path):
    history = [(1, 1, 4.0, None)] * 2
    sheet_entries = [(2, 1, 3.0), (2, 2, 5.0)]
    initial_dir = write_data_dir(
        tmp_path / "before", ratings=history, sheet_entries=sheet_entries
    )
    updated_tables = {
        "ratings": [*history, history[0], (5, 5, 1.0, None)],
        "sheet_entries": [*sheet_entries, sheet_entries[0], (1, 1, 4.0)],
    }
    updated_dir = write_data_dir(tmp_path / "after", **updated_tables)
    table_dir = str(tmp_path / "training")
    append_sheet_ratings(spark, initial_dir, table_dir)
    assert_rows_equal(
        append_sheet_ratings(spark, updated_dir, table_dir),
        append_sheet_ratings(spark, updated_dir),
    )


def test_each_batch_id_is_appended_once(spark, tmp_path):
    for batch_id in ("monday", "tuesday", "monday"):
        append_ratings(
            create_df(spark, [(1, 1, 4.0)]), str(tmp_path), "sheet", batch_id
        )
    assert_rows_equal(
        read_training_table(spark, str(tmp_path)), [(1, 1, 4.0, "sheet")] * 2
    )


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["small deliveries", "large deliveries"]
)
def test_upserts_are_idempotent_and_deletes_persist_across_batches(
    spark, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    initial_ratings = create_df(
        spark,
        [(1, 1, 5.0, at()), (1, 2, 5.0, at()), (1, 3, 5.0, at(days=9))],
        "ratings",
    )
    first_batch = [
        (10, 1, 1, "rate", 2.0, at(), at()),
        (11, 1, 2, "remove", None, at(days=2), at()),
        (12, 1, 3, "remove", None, at(days=2), at()),
        (13, 1, 1, "rate", 7.0, at(days=3), at()),
    ]
    late_batch = [(5, 1, 2, "rate", 3.0, at(days=1), at(days=30))]
    table = CurrentRatings(spark, str(tmp_path))
    for batch in (first_batch, first_batch, late_batch):
        table.upsert(create_df(spark, batch, "rating_changes"), initial=initial_ratings)
        assert_rows_equal(
            table.ratings(), [(1, 1, 2.0, at(), 10), (1, 3, 5.0, at(days=9), None)]
        )
        assert_rows_equal(table.quarantine(), first_batch[-1:])
