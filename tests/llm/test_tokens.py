"""Tests for token encoding, decoding and counting against the tokenizers library."""

import hashlib
import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.queries import VOCABULARY, bpe_round_trip, token_counts
from halfstar.llm.tokens.codec import decode, encode, encode_block, round_trip
from halfstar.llm.tokens.counts import count_tokens, find_single_token_strings
from halfstar.llm.tokens.merges import MergeTable
from halfstar.llm.tokens.vocabulary import Vocabulary
from tests.compare import assert_rows_equal, get_executed_plan
from tests.llm.corpus import documents, generate_text, read_table

BYTE_BPE_FILE = "byte_bpe_50k.json"
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (
        4,
        "It's THEY'LL 12345 a</w> ΟΔΟΣ İstanbul é ﬁ 中文 👩‍👩‍👧 \x00\x1c\x85\xa0　 end",
    ),
    (5, "<|endoftext|>a <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof"),
    (6, "a" * 20_001 + " " + "ab" * 5000 + "!" * 777),
    (7, generate_text("long", 30_000)),
    (8, "twice"),
    (8, "twice"),
    (None, "no id"),
]


@cache
def _load_vocabulary_and_tokenizer(name: str) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary.load(name), Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def _reference_token_ids(name: str, text: str | None) -> list[int]:
    return (
        _load_vocabulary_and_tokenizer(name)[1]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def _build_modified_vocabulary(
    output_dir: Path, model_overrides: dict | None = None, **overrides
) -> Vocabulary:
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE).read_text(encoding="utf-8")
    )
    (output_dir / "changed.json").write_text(
        json.dumps(
            spec | overrides | {"model": spec["model"] | (model_overrides or {})}
        )
    )
    return Vocabulary.load("changed.json", str(output_dir))


@pytest.mark.parametrize("name", [VOCABULARY, BYTE_BPE_FILE])
def test_encode_decode_and_count_match_reference_on_edge_cases(spark, name):
    (vocabulary, tokenizer), docs = _load_vocabulary_and_tokenizer(name), documents(
        spark, EDGE_CASE_ROWS
    )
    expected = [
        (doc_id, _reference_token_ids(name, text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    encoded = encode(docs, vocabulary)
    assert_rows_equal(encoded, expected)
    assert_rows_equal(
        decode(encoded, vocabulary),
        [(doc_id, tokenizer.decode(ids, False)) for doc_id, ids in expected],
    )
    expected_counts = [
        (doc_id, len((text or "").encode()), len(_reference_token_ids(name, text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(count_tokens(docs, vocabulary), expected_counts)
    assert "Exchange" not in get_executed_plan(encoded)


@pytest.mark.parametrize("name", [VOCABULARY, BYTE_BPE_FILE])
@settings(deadline=None)
@given(
    st.lists(
        st.text("aabelst'S1 .!\n\t\xa0 éΣ́😀", max_size=40), min_size=1, max_size=4
    )
)
def test_token_ids_match_reference_on_random_text(name, texts):
    assert encode_block(
        _load_vocabulary_and_tokenizer(name)[0], pa.array(texts)
    ).to_pylist() == [_reference_token_ids(name, text) for text in texts]


def test_byte_level_round_trip_is_lossless(spark):
    result = round_trip(
        documents(spark, EDGE_CASE_ROWS),
        _load_vocabulary_and_tokenizer(BYTE_BPE_FILE)[0],
    )
    assert_rows_equal(
        result.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )


def test_decode_skips_invalid_token_ids(spark):
    rows = [
        (1, None),
        (2, [None, -1, 10**12, *_reference_token_ids(BYTE_BPE_FILE, "ok")]),
        (3, _reference_token_ids(BYTE_BPE_FILE, "😀")[:1]),
    ]
    encoded = spark.createDataFrame(
        rows, "doc_id bigint, token_ids array<bigint>"
    ).coalesce(1)
    assert_rows_equal(
        decode(encoded, _load_vocabulary_and_tokenizer(BYTE_BPE_FILE)[0]),
        [(1, ""), (2, "ok"), (3, "�")],
    )


def test_empty_input_returns_no_rows(spark):
    for operator in (encode, round_trip, count_tokens):
        assert_rows_equal(
            operator(
                documents(spark, []), _load_vocabulary_and_tokenizer(VOCABULARY)[0]
            ),
            [],
        )


def test_single_token_fast_path_excludes_unreachable_tokens(spark, tmp_path):
    # "t" + "h" is merged first, so the "t" + "he" merge never applies to "the".
    vocabulary = _build_modified_vocabulary(
        tmp_path, {"merges": [["t", "h"], ["h", "e"], ["t", "he"]]}
    )
    single_token_strings = find_single_token_strings(vocabulary).to_pylist()
    assert b"th" in single_token_strings and b"the" not in single_token_strings
    assert_rows_equal(
        count_tokens(documents(spark, [(1, "the"), (2, "th")]), vocabulary),
        [(1, 3, 2), (2, 2, 1)],
    )


def test_rejects_unsupported_tokenizer_configs(tmp_path):
    with pytest.raises(ValueError, match="normalizer"):
        _build_modified_vocabulary(tmp_path, normalizer={"type": "StripAccents"})
    with pytest.raises(ValueError, match="plain BPE"):
        _build_modified_vocabulary(tmp_path, {"dropout": 0.1})
    with pytest.raises(ValueError, match="must come after"):
        MergeTable.of([(3, 1, 4), (1, 2, 3)])


def test_queries_match_reference_on_sample_documents(spark, small_dir):
    tokenizer = _load_vocabulary_and_tokenizer(VOCABULARY)[1]
    rows = read_table(small_dir, "documents").to_pylist()
    expected_digests, expected_counts = [], []
    for row in rows:
        ids = _reference_token_ids(VOCABULARY, row["text"])
        payloads = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        expected_digests.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        expected_counts.append(
            (row["doc_id"], len(row["text"].encode()), len(ids), len(ids) > 2048)
        )
    assert_rows_equal(bpe_round_trip(spark, small_dir), expected_digests)
    assert_rows_equal(token_counts(spark, small_dir), expected_counts)
