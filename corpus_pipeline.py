"""Corpus pipeline: toxicity filtering, near-duplicate and substring deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory with the labels and benchmark tables. All
but the last preserve the columns of `docs`. Null text is treated as empty and stays null. Empty tables stay empty.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.commands import run_command
from halfstar.llm.classifiers.toxicity import ToxicityModel
from halfstar.llm.leaks.decontamination import drop_contaminated
from halfstar.llm.leaks.items import split_items
from halfstar.llm.near_duplicates.classes import drop_near_duplicates
from halfstar.llm.queries import VOCABULARY
from halfstar.llm.repeats.removal import remove_repeated_substrings
from halfstar.llm.stages import run_stages
from halfstar.llm.tables import load
from halfstar.llm.tokens.codec import encode
from halfstar.llm.tokens.vocabulary import Vocabulary
from halfstar.plans.scratch import IterationMaterializer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model fitted on the labelled documents in `sf_dir`. Rows are classified independently."""
    labels = load(spark, sf_dir, "labels").selectExpr("doc_id", "toxic AS label")
    return ToxicityModel.fit(load(spark, sf_dir, "documents"), labels).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, choosing the smallest doc_id even if it is not unique."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 200-byte substring and recompute n_chars. Emptied rows are kept."""
    deduplicated = remove_repeated_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark in `sf_dir`. Rows are checked independently."""
    return drop_contaminated(docs, split_items(load(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the full text of each row and return (doc_id, token_ids, n_tokens)."""
    return encode(docs, Vocabulary.load(VOCABULARY)).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, and is released once the next
    stage's output has been written.
    """
    docs = load(spark, sf_dir, "documents")
    materializer = IterationMaterializer()
    for _, stage in STAGES:
        docs = materializer.advance(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a job that saves each stage's output, and print the row count after each stage."""
    parser = argparse.ArgumentParser(
        description="Clean and encode a corpus. Run it again to go on after a stop."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="folder that keeps the result of each stage")
    parser.set_defaults(job=partial(run_stages, stages=STAGES))
    run_command(parser, argv)


if __name__ == "__main__":
    main()
