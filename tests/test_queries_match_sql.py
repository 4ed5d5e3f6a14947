"""Compare each query that has a SQL equivalent against that reference SQL, run in DuckDB."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from halfstar.catalog import get_all_queries
from halfstar.session import settings
from tests.awkward import generate_edge_case_tables
from tests.build import NO_BROADCAST_CONF, write_data_dir
from tests.compare import assert_matches_sql, get_executed_plan
from tests.parallel import run_selected_checks

QUERIES = get_all_queries()


def _get_query_sql(name: str) -> str | None:
    """Look up a query's reference SQL by its uppercased name in the sibling `sql` module. Return None if absent."""
    module_name = QUERIES[name].__module__.removesuffix("queries") + "sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_query_sql(name)]


def _check_query(spark, data_dir: str, name: str) -> None:
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, _get_query_sql(name), data_dir)
    plan = get_executed_plan(result)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.fixture(scope="module")
def sample_checks(request, spark, small_dir):
    return run_selected_checks(request, partial(_check_query, spark, small_dir))


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_dir):
    with settings(spark, NO_BROADCAST_CONF):
        return run_selected_checks(request, partial(_check_query, spark, awkward_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(awkward_checks, name):
    awkward_checks[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "audit_ratings",
        "audit_holdout_split",
        "rating_profile",
        "item_count_stats",
        "point_in_time_predictions",
        "compare_predictors",
        "paired_predictor_comparison",
        "popularity_exponent_sweep",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    _check_query(spark, empty_dir, name)


@pytest.mark.parametrize("name", ["predict_baseline", "compare_predictors"])
def test_matches_sql_without_valid_training_ratings(spark, tmp_path, name):
    _check_query(
        spark,
        write_data_dir(
            tmp_path, **generate_edge_case_tables() | {"ratings": [(1, 1, 0.0, None)]}
        ),
        name,
    )
