"""Tokenization and BM25 weighting of benchmark items."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import to_list_array
from halfstar.llm.blocks import map_text
from halfstar.llm.words import hash_words
from halfstar.plans.joins import lookup_join
from halfstar.plans.scratch import materialize

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
B = 0.75
_UP_TO_LAST_SENTENCE = r"(?s)\A(.*[.?!:])\s+\S"


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split single-text items into (item_id, question, answer), using the last sentence as the answer.

    A single-sentence item becomes a question with an empty answer.
    """
    question = F.coalesce(
        F.nullif(F.regexp_extract("text", _UP_TO_LAST_SENTENCE, 1), F.lit("")), "text"
    )
    answer = F.substr("text", F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def compute_bm25_weights(items: DataFrame, min_words: int) -> DataFrame:
    """Return (item_id, words, n_question, postings) for items with at least `min_words` words.

    `postings` is an array of (term, weight). The BM25 weights are normalized by the item's score against itself, so
    that one threshold works for both short and long items.
    """
    tokenized_df = items.select(
        "item_id",
        _word_hashes("question").alias("question"),
        _word_hashes("answer").alias("answer"),
    )
    columns = [
        "item_id",
        "concat(question, answer) AS words",
        "size(question) AS n_question",
    ]
    indexed_df = materialize(
        tokenized_df.selectExpr(*columns, "monotonically_increasing_id() AS serial")
    )
    indexed_df = indexed_df.filter(F.size("words") >= min_words)
    n_items, mean_length = indexed_df.agg(F.count("*"), F.avg(F.size("words"))).first()

    occurrences = indexed_df.selectExpr(
        "serial", "size(words) AS length", "explode(words) AS term"
    )
    term_counts = materialize(
        occurrences.groupBy("serial", "length", "term").agg(F.count("*").alias("tf"))
    )
    idf = F.log1p((n_items - F.col("df") + 0.5) / (F.col("df") + 0.5))
    saturation = (
        F.col("tf")
        * (BM25_K1 + 1)
        / (F.col("tf") + BM25_K1 * (1 - B + B * F.col("length") / F.lit(mean_length)))
    )
    term_stats = lookup_join(
        term_counts, term_counts.groupBy("term").agg(F.count("*").alias("df")), "term"
    )
    item_groups = term_stats.withColumn("weight", idf * saturation).groupBy("serial")
    postings_df = item_groups.agg(
        F.collect_list(F.struct("term", "weight")).alias("postings"),
        F.sum("weight").alias("total"),
    )
    postings = F.transform(
        "postings",
        lambda posting: posting.withField("weight", posting.weight / F.col("total")),
    )
    return indexed_df.join(postings_df, "serial").select(
        "item_id", "words", "n_question", postings.alias("postings")
    )


def _word_hashes(text: str) -> Column:
    def hash_block(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        return to_list_array(words.hashes.view(np.int64), words.bounds)

    return map_text(text, hash_block, "array<bigint>")
