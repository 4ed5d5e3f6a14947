"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.classifiers.labels import assign_fold
from halfstar.llm.classifiers.quality import QualityModel, extract_features
from halfstar.llm.classifiers.toxicity import ToxicityModel
from halfstar.llm.leaks.decontamination import find_leaks
from halfstar.llm.leaks.items import split_items
from halfstar.llm.near_duplicates.classes import find_duplicate_classes
from halfstar.llm.pages.extraction import extract_articles
from halfstar.llm.repeats.removal import cut_repeats
from halfstar.llm.search.neighbours import nearest_neighbours
from halfstar.llm.shards.assignment import assign_shards
from halfstar.llm.tables import load
from halfstar.llm.tokens.codec import round_trip
from halfstar.llm.tokens.counts import count_tokens
from halfstar.llm.tokens.vocabulary import Vocabulary
from halfstar.plans.scratch import materialize

VOCABULARY = "word_bpe_49k.json"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, vocabulary: str = VOCABULARY
) -> DataFrame:
    """Encode and decode every document, returning digests for comparison with another tokenizer's output."""
    return round_trip(
        load(spark, data_dir, "documents"), Vocabulary.load(vocabulary)
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and size of each document's class of exact and near duplicates."""
    return find_duplicate_classes(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for evaluation."""
    docs = load(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    model = ToxicityModel.fit(
        docs, _load_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _predict_labels(docs, held_out, model.score(), threshold=0.5)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product of each one whose ID is divisible by 20."""
    embeddings = load(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_articles(load(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str = VOCABULARY,
    limit: int = 2048,
) -> DataFrame:
    """Count the bytes and tokens in every document, and flag documents that exceed the context length `limit`."""
    counts = count_tokens(
        load(spark, data_dir, "documents"), Vocabulary.load(vocabulary)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of repeated 200-byte substrings, including the first."""
    return cut_repeats(load(spark, data_dir, "documents"), keep_first=False).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "cast(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a benchmark contamination flag, the matching item IDs and the maximum overlaps for each document."""
    items = split_items(load(spark, data_dir, "benchmark"))
    overlap_fields = ("overlap", "question_overlap", "answer_overlap")
    return find_leaks(load(spark, data_dir, "documents"), items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "array_distinct(leaks.item_id) AS item_ids",
        *(
            f"coalesce(array_max(leaks.{field}), 0D) AS {field}"
            for field in overlap_fields
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out 25% of the labels for evaluation."""
    held_out = assign_fold("doc_id", 4) == 2
    features = materialize(
        load(spark, data_dir, "documents").select(
            "doc_id", extract_features().alias("statistics")
        )
    )
    model = QualityModel.fit(
        features, _load_training_labels(spark, data_dir, "quality", held_out)
    )
    return _predict_labels(features, held_out, model.score(), threshold=0.7)


def balanced_shards(
    spark: SparkSession, data_dir: str, *, n_shards: int = 8
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts in the same shard.

    The `bytes` strategy (the `law` column) balances sizes but makes no guarantees when a shard is added, so
    `grown_shard` is null.
    """
    return assign_shards(load(spark, data_dir, "documents"), n_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, label: str, held_out: Column
) -> DataFrame:
    return (
        load(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label).alias("label"))
    )


def _predict_labels(
    rows: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = rows.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
