"""Tests that shard files store rows in slot order and that manifest verification detects corruption."""

import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from halfstar.errors import DataCheckError
from halfstar.llm.shards.assignment import assign_shards
from halfstar.llm.shards.files import verify_shards, write_shards
from halfstar.session import settings
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text

EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (None, "é"),
    (1002, "twice"),
    (1002, "twice"),
    (1003, generate_text("long", 5000)),
]
ROWS = [
    (n, generate_text(n, n) if n % 3 else "a third of all rows") for n in range(300)
] + EDGE_CASE_ROWS


def _list_shard_files(output_dir: Path, shard: int) -> list[Path]:
    return sorted(output_dir.glob(f"documents/shard={shard}/*.parquet"))


@pytest.mark.usefixtures("as_if_large")
def test_parallel_write_preserves_slot_order_within_shards(spark, tmp_path):
    docs = documents(spark, ROWS)
    output_dir = tmp_path / "shards"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = write_shards(docs, str(output_dir), 2)
    assignments = assign_shards(docs, 2).orderBy("slot").collect()
    expected_manifest = []
    for shard in range(2):
        assert len(_list_shard_files(output_dir, shard)) > 1
        written_rows = [
            row
            for file in _list_shard_files(output_dir, shard)
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        expected = [row for row in assignments if row.shard == shard]
        actual = [
            (row["doc_id"], zlib.crc32((row["text"] or "").encode()))
            for row in written_rows
        ]
        assert actual == [(row.doc_id, row.text_crc32) for row in expected]
        expected_manifest.append(
            (
                shard,
                len(expected),
                sum(row.size for row in expected),
                sum(row.text_crc32 for row in expected) % 2**32,
            )
        )
    assert_rows_equal(manifest, expected_manifest)
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/documents").drop("shard"),
        docs.drop("shard").collect(),
    )


def test_write_rejects_overwrite_and_verify_detects_extra_file(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    output_dir = tmp_path / "shards"
    manifest = write_shards(docs, str(output_dir), 3).collect()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(docs, str(output_dir), 3)
    assert_rows_equal(verify_shards(spark, str(output_dir)), manifest)
    (output_dir / "documents/shard=1/again.parquet").write_bytes(
        _list_shard_files(output_dir, 1)[0].read_bytes()
    )
    with pytest.raises(DataCheckError, match=r"shards \[1\] differ"):
        verify_shards(spark, str(output_dir))


def test_empty_input_returns_empty_manifest(spark, tmp_path):
    assert_rows_equal(
        write_shards(documents(spark, []), str(tmp_path / "shards"), 3), []
    )
    assert_rows_equal(verify_shards(spark, str(tmp_path / "shards")), [])
