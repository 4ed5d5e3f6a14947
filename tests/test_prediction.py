"""Tests for the baseline predictors and model persistence."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.operators.prediction.model import BaselineModel
from halfstar.operators.prediction.predictors import ALL_METHODS, predict
from halfstar.operators.prediction.replay import predict_point_in_time
from halfstar.operators.prediction.store import ModelStore
from halfstar.session import settings
from tests.build import at, create_df
from tests.compare import assert_rows_equal
from tests.tiny import PREDICTIONS, TEST, TRAIN


def _assert_same_model(actual: BaselineModel, expected: BaselineModel) -> None:
    for table in ("overall", "users", "items"):
        assert_rows_equal(getattr(actual, table), getattr(expected, table))


def test_item_deviations(spark):
    items = BaselineModel.fit(create_df(spark, TRAIN)).items.select(
        "item_id", "deviation"
    )
    assert_rows_equal(
        items, [(1, 0.325), (2, -4 / 9), (3, 0.0), (4, 0.5), (5, 1 / 3), (6, 0.0)]
    )


@pytest.mark.parametrize("method", ALL_METHODS)
def test_predictions_in_every_cold_start_case(spark, method):
    expected = [
        (*row, prediction)
        for row, prediction in zip(TEST, PREDICTIONS[method], strict=True)
    ]
    assert_rows_equal(
        predict(create_df(spark, TRAIN), create_df(spark, TEST), method), expected
    )


def test_predict_rejects_unknown_method(spark):
    with pytest.raises(ValueError, match="Unknown method"):
        predict(create_df(spark, TRAIN), create_df(spark, TEST), "median")


def test_failed_save_preserves_previous_model(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    model = BaselineModel.fit(create_df(spark, TRAIN))
    store.save(model)
    new_model = BaselineModel.fit(create_df(spark, TEST))
    with pytest.raises(PySparkException, match="power cut"):
        store.save(
            replace(
                new_model,
                items=new_model.items.withColumn(
                    "deviation", F.raise_error("power cut").cast("double")
                ),
            )
        )
    _assert_same_model(store.load_or_fit(create_df(spark, TEST)), model)


def test_incremental_refresh_with_overlapping_batches_matches_full_refit(
    spark, tmp_path
):
    new_ratings = [(1, 4, 1.0), (9, 1, 2.0), (4, 9, 5.0), (1, 4, 2.5), (9, 2, 4.0)]
    changes = [
        (change_id, user, item, "rate", rating, at(), at())
        for change_id, (user, item, rating) in enumerate(new_ratings)
    ]
    removal = (99, 1, 1, "remove", None, at(), at())
    store = ModelStore(spark, str(tmp_path))
    train = create_df(spark, TRAIN)
    initial_model = store.load_or_fit(train)
    for batch in (changes[:3] * 2, [*changes[2:], removal], changes):
        store.refresh(train, create_df(spark, batch, "rating_changes"))
    _assert_same_model(
        store.load(), BaselineModel.fit(create_df(spark, TRAIN + new_ratings))
    )
    _assert_same_model(store.load(as_fitted=True), initial_model)


def test_refresh_requires_refit_when_training_data_changes(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    updated_train = [*TRAIN, (1, 5, 1.0)]
    store.load_or_fit(create_df(spark, TRAIN))
    changes = create_df(spark, [(1, 1, 4, "rate", 2.0, at(), at())], "rating_changes")
    with pytest.raises(DataCheckError, match="not fitted on these ratings"):
        store.refresh(create_df(spark, updated_train), changes)
    store.refresh(create_df(spark, updated_train), changes, refit_if_changed=True)
    _assert_same_model(
        store.load(), BaselineModel.fit(create_df(spark, [*updated_train, (1, 4, 2.0)]))
    )


def test_point_in_time_predictions_ignore_session_time_zone(spark):
    # Zurich's DST transition skips from 2:00 to 3:00 on this date, so both local times would map to the same instant.
    earlier = datetime(2024, 3, 31, 2, 30)
    later = datetime(2024, 3, 31, 3, 30)
    history = create_df(
        spark,
        [
            (1, 1, 5.0, earlier),
            (2, 2, 2.0, earlier),
            (1, 3, 1.0, later),
            (3, 3, 4.0, None),
        ],
        "ratings",
    )
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Zurich"}):
        predictions = predict_point_in_time(history).drop("rating", "rated_at")
        assert_rows_equal(
            predictions,
            [(1, 1, None, None, None), (2, 2, None, None, None), (1, 3, 3.5, 5.0, 3.5)],
        )
