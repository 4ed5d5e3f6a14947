"""Benchmark decontamination: retrieve candidate items for each training passage with BM25, then verify the overlap.

`items` has columns (item_id, question, answer). The item index is shipped to the executors, so documents are never
shuffled. Matching ignores case, punctuation and whitespace. Null texts, questions and answers are treated as empty.
Items shorter than one n-gram (`run_words` words) never match, since a match would be indistinguishable from chance.
Rows in both tables are evaluated independently, regardless of their ids.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.blocks import map_text
from halfstar.llm.leaks.items import compute_bm25_weights
from halfstar.llm.leaks.passages import LEAK_TYPE, LeakRule, PassageSearch
from halfstar.plans.scratch import IterationMaterializer, scratch_scope

# An index of this many words takes under 100 MB. A larger benchmark is searched in several passes.
WORDS_PER_INDEX = 2_000_000
DEFAULT_LEAK_RULE = LeakRule()


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = DEFAULT_LEAK_RULE
) -> DataFrame:
    """Return (doc_id, leaks) for each row, where `leaks` is empty for a clean document.

    `leaks` is an array of (item_id, bm25, overlap, question_overlap, answer_overlap) sorted by item_id. Each overlap is
    the fraction of words matched in the item, question or answer. It is null for a question or answer with no words.
    """
    leaks_df = docs.select(
        "doc_id", "text", F.array().cast(f"array<{LEAK_TYPE}>").alias("leaks")
    )
    materializer = IterationMaterializer()
    for pass_index, leaks_col in enumerate(_leak_columns(items, rule)):
        leaks_df = (
            materializer.advance(leaks_df) if pass_index else leaks_df
        ).withColumn("leaks", F.concat("leaks", leaks_col))
    return leaks_df.select("doc_id", F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = DEFAULT_LEAK_RULE
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    materializer = IterationMaterializer()
    for pass_index, leaks_col in enumerate(_leak_columns(items, rule)):
        docs = (materializer.advance(docs) if pass_index else docs).filter(
            F.size(leaks_col) == 0
        )
    return docs


def _leak_columns(items: DataFrame, rule: LeakRule) -> Iterator[Column]:
    """Yield a column of the leaks in `text` for each size-bounded shard of `items`. BM25 weights span all shards."""
    with scratch_scope(items.sparkSession) as keep:
        weighted_df = keep(compute_bm25_weights(items, rule.run_words))
    (n_words,) = weighted_df.agg(F.sum(F.size("words"))).first()
    n_shards = math.ceil((n_words or 0) / WORDS_PER_INDEX)
    for shard in range(n_shards):
        table = weighted_df.filter(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(n_shards)) == shard
        ).toArrow()
        if len(table):
            yield map_text(
                "text",
                PassageSearch(table.sort_by("item_id"), rule).leaks,
                f"array<{LEAK_TYPE}>",
            )
