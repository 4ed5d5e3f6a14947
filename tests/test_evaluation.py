"""Tests for holdout metrics, alignment of external predictions, confidence intervals and blending."""

import numpy as np
import pandas as pd
import pytest

from halfstar.errors import DataCheckError
from halfstar.operators.evaluation import queries
from halfstar.operators.evaluation.accuracy import method_errors, paired_differences
from halfstar.operators.evaluation.splits import cross_validate
from halfstar.operators.evaluation.submissions import check_alignment, mae_per_model
from halfstar.operators.prediction.model import BaselineModel
from halfstar.operators.prediction.predictors import ALL_METHODS
from tests.build import create_df, read_valid_ratings
from tests.compare import assert_rows_equal
from tests.tiny import EXPECTED_MAE, TEST, TRAIN

GROUND_TRUTH = [(1, 1, 4.0), (1, 2, 2.0)]
SCORES = {
    "complete": [(1, 1, 7.0), (1, 2, 2.0), (1, None, 3.0)],
    "short": [(1, 1, 4.0), (1, 2, np.nan)],
    "repeated": [(1, 1, 4.0), (1, 1, 5.0), (1, 2, 2.0)],
    "astray": [(1, 1, 4.0), (2, 2, 2.0)],
}


def _build_scores_df(spark, *models: str):
    return create_df(
        spark,
        [(model, *row) for model in models for row in SCORES[model]],
        "outside_scores",
    )


def _predict_with_pandas(data_dir: str) -> pd.DataFrame:
    train = read_valid_ratings(data_dir)
    test = read_valid_ratings(data_dir, "holdout_ratings")
    global_mean = train.rating.mean()
    train_user_mean = train.groupby("user_id").rating.transform("mean")
    deviations = (
        (train.rating - train_user_mean)
        / np.where(
            train.rating > train_user_mean, 5 - train_user_mean, train_user_mean - 1
        )
    ).fillna(0)
    user_mean = test.user_id.map(train.groupby("user_id").rating.mean()).fillna(
        global_mean
    )
    item_deviation = test.item_id.map(deviations.groupby(train.item_id).mean())

    def predict_baseline(deviation: pd.Series) -> pd.Series:
        return user_mean + deviation * np.where(
            deviation > 0, 5 - user_mean, user_mean - 1
        )

    return test.assign(
        user_mean=user_mean,
        item_mean=test.item_id.map(train.groupby("item_id").rating.mean()).fillna(
            global_mean
        ),
        baseline=predict_baseline(item_deviation.fillna(global_mean)),
        baseline_cold_zero=predict_baseline(item_deviation.fillna(0)),
        **{"global": global_mean},
    )


def test_computes_mae_for_all_methods(spark):
    features = BaselineModel.fit(create_df(spark, TRAIN)).describe(
        create_df(spark, TEST)
    )
    assert_rows_equal(
        method_errors(features, methods=ALL_METHODS).select("method", "mae"),
        EXPECTED_MAE.items(),
    )


def test_paired_differences_weight_users_equally(spark):
    features = BaselineModel.fit(create_df(spark, TRAIN)).describe(
        create_df(spark, [(1, 4, 5.0), (1, 9, 3.0), (2, 3, 3.0)])
    )
    # Compared with the global mean predictor, the baseline's MAE is 1.5 higher for user 1 and 0.5 lower for user 2.
    assert_rows_equal(
        paired_differences(features).where("rival = 'global'"),
        [("global", 2, 1, 1, 0.5, 1.0)],
    )


def test_alignment_counts(spark):
    expected = [
        ("complete", 2, 2, 2, 0, True),
        ("short", 2, 1, 1, 1, False),
        ("repeated", 2, 3, 3, 0, False),
        ("astray", 2, 2, 1, 1, False),
    ]
    assert_rows_equal(
        check_alignment(
            create_df(spark, GROUND_TRUTH), _build_scores_df(spark, *SCORES)
        ),
        expected,
    )


def test_mae_is_computed_only_for_aligned_models(spark):
    metrics = mae_per_model(
        create_df(spark, GROUND_TRUTH), _build_scores_df(spark, "complete", "short")
    )
    assert_rows_equal(metrics, [("complete", True, 1.5), ("short", False, None)])


@pytest.mark.parametrize("check", [check_alignment, mae_per_model])
def test_strict_mode_raises_on_misaligned_model(spark, check):
    assert (
        check(
            create_df(spark, GROUND_TRUTH),
            _build_scores_df(spark, "complete"),
            strict=True,
        ).count()
        == 1
    )
    with pytest.raises(DataCheckError, match="short"):
        check(
            create_df(spark, GROUND_TRUTH),
            _build_scores_df(spark, "complete", "short"),
            strict=True,
        )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_bootstrap_interval_matches_clustered_standard_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    test = _predict_with_pandas(data_dir)
    intervals = queries.bootstrap_mae_interval(spark, data_dir).collect()
    assert len(intervals) == 4
    for method, mae, low, high in intervals:
        errors = (test.rating - test[method]).abs()
        std_error = np.linalg.norm(
            (errors - errors.mean()).groupby(test.user_id).sum()
        ) / len(test)
        assert mae == pytest.approx(errors.mean())
        assert (low, high) == pytest.approx(
            (mae - 1.96 * std_error, mae + 1.96 * std_error), abs=std_error
        )
    assert_rows_equal(queries.bootstrap_mae_interval(spark, data_dir), intervals)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_blend_matches_numpy_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    test = _predict_with_pandas(data_dir).assign(intercept=1.0)
    features = test[["intercept", "user_mean", "item_mean", "baseline_cold_zero"]]
    fit_mask = test.user_id % 2 == test.item_id % 2
    weights = np.linalg.lstsq(features[fit_mask], test.rating[fit_mask])[0]
    mae = (features @ weights - test.rating)[~fit_mask].abs().mean()
    assert_rows_equal(
        queries.blend_predictors(spark, data_dir),
        [(fit_mask.sum(), (~fit_mask).sum(), *weights, mae)],
    )


def test_blend_and_bootstrap_handle_empty_input(spark, empty_dir):
    assert_rows_equal(
        queries.blend_predictors(spark, empty_dir).select("n_fit", "n_test", "mae"),
        [(0, 0, None)],
    )
    assert_rows_equal(
        queries.bootstrap_mae_interval(spark, empty_dir).drop("method"),
        [(None, None, None)] * 4,
    )


@pytest.mark.usefixtures("as_if_large")
def test_cross_validation_selects_fold_mean_before_item_join(spark):
    plan = cross_validate(create_df(spark, TRAIN))._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    assert "user_mean:double" in plan.left().schema().simpleString()
