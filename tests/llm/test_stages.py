"""Tests that a pipeline resumes from completed stages and reuses outputs only when inputs are unchanged."""

import pytest
from pyspark.errors import PySparkException

from halfstar.llm.stages import run_stages
from tests.compare import assert_rows_equal
from tests.llm.corpus import write_corpus

ROWS = [(n, str(n), None, None, None) for n in range(10)]
EVEN_IDS_STAGE = ("even", lambda spark, docs, data_dir: docs.filter("doc_id % 2 = 0"))
SMALL_IDS_STAGE = ("small", lambda spark, docs, data_dir: docs.filter("doc_id < 3"))
FAILING_STAGE = (
    "small",
    lambda spark, docs, data_dir: docs.filter("assert_true(doc_id < 3) IS NULL"),
)


def test_reuses_completed_stages_and_reruns_failed_stage(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=ROWS)
    output_dir = str(tmp_path / "out")
    with pytest.raises(PySparkException):
        run_stages(spark, [EVEN_IDS_STAGE, FAILING_STAGE], data_dir, output_dir)
    report = run_stages(spark, [EVEN_IDS_STAGE, SMALL_IDS_STAGE], data_dir, output_dir)
    assert_rows_equal(
        report.drop("path"), [("even", 10, 5, True), ("small", 5, 2, False)]
    )
    assert_rows_equal(spark.read.parquet(report.collect()[-1].path), [ROWS[0], ROWS[2]])


def test_changed_inputs_or_upstream_stages_invalidate_outputs(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("out"))
    run_stages(
        spark,
        [EVEN_IDS_STAGE, SMALL_IDS_STAGE],
        write_corpus(tmp_path_factory.mktemp("old"), documents=ROWS),
        output_dir,
    )
    new_data_dir = write_corpus(
        tmp_path_factory.mktemp("new"), documents=ROWS, benchmark=[(1, "a new item")]
    )
    assert (
        run_stages(spark, [EVEN_IDS_STAGE, SMALL_IDS_STAGE], new_data_dir, output_dir)
        .filter("reused")
        .isEmpty()
    )
    assert_rows_equal(
        run_stages(spark, [SMALL_IDS_STAGE], new_data_dir, output_dir).drop("path"),
        [("small", 10, 3, False)],
    )
