"""Tests for the corpus CLI, chaining each command's output into the next."""

import pytest

from halfstar.llm.cli import main
from halfstar.llm.queries import VOCABULARY
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, write_corpus

PASSAGE = generate_text("passage", 20)
ITEM = generate_text("item", 20)
TEXTS = {
    1: f"{generate_text(1)}({PASSAGE})",
    2: f"{generate_text(2)}[{PASSAGE}]",
    3: f"{generate_text(3)} {ITEM}",
    4: "a",
    5: "a",
}


@pytest.fixture
def data_dir(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr("halfstar.commands.get_session", lambda: spark)
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in TEXTS.items()]
    return write_corpus(tmp_path, documents=rows, benchmark=[(1, ITEM)])


def test_chained_commands_produce_verified_shards_and_tokens(spark, data_dir):
    main(
        [
            "dedup",
            f"{data_dir}/documents.parquet",
            "--threshold",
            "0.9",
            "--save",
            f"{data_dir}/distinct",
        ]
    )
    main(
        [
            "cut-repeats",
            f"{data_dir}/distinct",
            "--min-bytes",
            "50",
            "--save",
            f"{data_dir}/cut",
        ]
    )
    main(
        [
            "decontaminate",
            f"{data_dir}/cut",
            f"{data_dir}/benchmark.parquet",
            "--save",
            f"{data_dir}/clean",
        ]
    )
    main(["shard", f"{data_dir}/clean", f"{data_dir}/shards", "--n-shards", "2"])
    main(["verify-shards", f"{data_dir}/shards"])
    main(
        [
            "encode",
            f"{data_dir}/shards/documents",
            VOCABULARY,
            "--save",
            f"{data_dir}/tokens",
        ]
    )
    expected = [(1, TEXTS[1]), (2, f"{generate_text(2)}[]"), (4, "a")]
    assert_rows_equal(
        spark.read.parquet(f"{data_dir}/shards/documents").select("doc_id", "text"),
        expected,
    )
    assert_rows_equal(
        spark.read.parquet(f"{data_dir}/tokens")
        .filter("size(token_ids) = 1")
        .select("doc_id"),
        [(4,)],
    )


def test_query_command_forwards_options(spark, data_dir):
    main(
        [
            "query",
            "token_counts",
            data_dir,
            "--limit",
            "1",
            "--save",
            f"{data_dir}/counts",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{data_dir}/counts")
        .filter("NOT over_limit")
        .select("doc_id"),
        [(4,), (5,)],
    )


def test_verify_shards_fails_on_missing_manifest(data_dir):
    with pytest.raises(SystemExit, match="/manifest"):
        main(["verify-shards", data_dir])
