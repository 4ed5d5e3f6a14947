"""End-to-end pipeline tests on a synthetic corpus that exercises every filtering stage."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm.queries import VOCABULARY
from halfstar.plans.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    SCHEMAS,
    documents,
    replace_words,
    generate_toxic_text,
    generate_text,
    write_corpus,
)

PASSAGE = generate_text("passage", 70)
ITEM = generate_text("item", 20)
TOXIC_DOCS = {n: generate_toxic_text(n) for n in range(0, 300, 5)}
CLEAN_DOCS = {n: generate_text(n) for n in range(300) if n not in TOXIC_DOCS} | {
    300: None,
    None: "no id",
    301: generate_text("long", 20_000),
}
DUPLICATE_DOCS = {400: CLEAN_DOCS[1], 401: replace_words(CLEAN_DOCS[2], 0, 1), 402: ""}
REPEATED_PASSAGE_DOCS = {
    500: f"{generate_text(500)}({PASSAGE})",
    501: f"{generate_text(501)}[{PASSAGE}]",
}
CONTAMINATED_DOCS = {600: f"{generate_text(600)} {ITEM} {generate_text(601)}"}


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    texts = (
        TOXIC_DOCS
        | CLEAN_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    )
    rows = [
        (doc_id, text, None, "web", None)
        for doc_id, text in [*texts.items(), (3, CLEAN_DOCS[3])]
    ]
    labels = [(doc_id, None, int(doc_id in TOXIC_DOCS)) for doc_id in range(300)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, ITEM), (2, None)]
    )
    final_texts = CLEAN_DOCS | REPEATED_PASSAGE_DOCS | {501: f"{generate_text(501)}[]"}
    expected_by_stage = [
        [
            *(
                CLEAN_DOCS | DUPLICATE_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS
            ).items(),
            (3, CLEAN_DOCS[3]),
        ],
        (CLEAN_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS).items(),
        (final_texts | CONTAMINATED_DOCS).items(),
        final_texts.items(),
    ]

    docs_df = input_df = documents(spark, rows, SCHEMAS["documents"])
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), expected_rows in zip(filter_stages, expected_by_stage, strict=True):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(docs_df.select("doc_id", "text"), expected_rows)
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
    token_ids = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in final_texts.items()
    }
    assert_rows_equal(
        tokenize(spark, docs_df, data_dir),
        [(doc_id, ids, len(ids)) for doc_id, ids in token_ids.items()],
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens"] and result_df.isEmpty()
    )
