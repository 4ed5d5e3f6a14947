"""Compression-based toxicity classifier: a text is toxic if the toxic dictionary compresses its windows better.

Each class has its own zstandard dictionary. It is trained on discriminative segments, because the most frequent
segments are the same in both classes. The mapping from bytes saved to toxicity probability is calibrated on
out-of-fold documents.

Scores depend only on the text. Null text is treated as empty, rows are scored independently, and long texts are not
truncated. If there are no toxic training rows, no text is classified as toxic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import to_list_array, sizes_to_offsets
from halfstar.llm.blocks import clean_text, map_text, iter_text_blocks
from halfstar.llm.classifiers.calibration import fit_logistic_regression, sigmoid
from halfstar.llm.classifiers.compression import DictionaryPair, encode_words
from halfstar.llm.classifiers.labels import get_valid_labels
from halfstar.llm.words import hash_shingles, hash_words
from halfstar.plans.scratch import materialize, scratch_scope

MAX_ROWS_PER_CLASS = 20_000
N_FOLDS = 4
# A segment enters a class's dictionary only if its relative document frequency exceeds the other's by this factor.
MIN_LIFT = 40
MAX_SEGMENTS = 1 << 16


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of compression dictionaries and the coefficients that map their features to log odds."""

    dictionaries: DictionaryPair
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows_per_class: int = MAX_ROWS_PER_CLASS,
    ) -> Self:
        """Fit on `labels` (doc_id, label), where 1 is toxic, using at most `max_rows_per_class` documents per class."""
        with scratch_scope(docs.sparkSession):
            labels = materialize(
                get_valid_labels(labels).join(
                    docs.select("doc_id"), "doc_id", "left_semi"
                )
            )
            sample_df = materialize(
                _sample_training_docs(docs, labels, max_rows_per_class)
            )
            *fold_dictionaries, dictionaries = _train_dictionaries(sample_df)
            oof_rows = _out_of_fold_features(sample_df, fold_dictionaries)
            class_counts = dict(labels.groupBy("label").count().collect())
        classes = oof_rows[:, 0].astype(int)
        # Upweight each downsampled class to reflect its original row count.
        weights = np.array(
            [
                max(1, class_counts.get(label, 0) / max_rows_per_class)
                for label in (0, 1)
            ]
        )
        return cls(
            dictionaries,
            fit_logistic_regression(
                oof_rows[:, 1:], classes, weights[classes] / weights.min()
            ),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic."""
        return map_text(
            text, partial(_score_block, self.dictionaries, self.coefficients), "double"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns."""
        return docs.filter(self.score() < threshold)


def _score_block(
    dictionaries: DictionaryPair, coefficients: np.ndarray, texts: pa.Array
) -> pa.Array:
    return pa.array(
        sigmoid(
            coefficients[0]
            + (dictionaries.evidence(encode_words(texts)) * coefficients[1:]).sum(
                axis=1
            )
        )
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample (label, fold, text), roughly deduplicated by MinHash so that copied words don't look discriminative."""
    class_dfs = [labels.filter(F.col("label") == label) for label in (0, 1)]
    non_toxic_df, toxic_df = (
        df.orderBy(F.xxhash64("doc_id")).limit(max_rows) for df in class_dfs
    )
    sample_df = docs.select("doc_id", clean_text("text").alias("text")).join(
        F.broadcast(non_toxic_df.union(toxic_df)), "doc_id"
    )
    minhash_groups = sample_df.withColumn(
        "family", map_text("text", _min_shingle_hashes, "bigint")
    ).groupBy("family", "label")
    deduplicated_df = minhash_groups.agg(F.min("text").alias("text"))
    return deduplicated_df.selectExpr(
        "label", f"pmod(hash(family), {N_FOLDS}) AS fold", "text"
    )


def _train_dictionaries(sample_df: DataFrame) -> list[DictionaryPair]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all folds."""
    # Each dictionary has its own training subset, indexed by the "cell" column. A pair's subsets are adjacent.
    predicates = [
        f"label = {label} AND fold <> {fold}"
        for fold in range(N_FOLDS + 1)
        for label in (0, 1)
    ]
    count_exprs = [F.count_if(F.expr(predicate)) for predicate in predicates]
    sizes = list(sample_df.agg(*count_exprs).first())
    doc_codes = sample_df.withColumn(
        "code", F.explode(map_text("text", _distinct_codes, "array<bigint>"))
    )
    doc_counts = doc_codes.groupBy("code").agg(F.array(*count_exprs).alias("counts"))
    llr_exprs = [
        _log_likelihood_ratio(F.col("counts"), sizes, subset, subset ^ 1)
        for subset in range(len(count_exprs))
    ]
    # Raise the threshold with the sample size, since more segments can appear significant by chance.
    is_significant = F.col("strength") > math.log(1 + sizes[-2] + sizes[-1]) + 2.5
    significant_df = doc_counts.select(
        "code", F.posexplode(F.array(*llr_exprs)).alias("cell", "strength")
    ).filter(is_significant)
    top_segments = (
        significant_df.orderBy(F.desc("strength"), "code", "cell")
        .limit(MAX_SEGMENTS)
        .toArrow()
    )
    contents = [
        top_segments.filter(pc.field("cell") == subset)["code"].to_numpy()
        for subset in range(len(count_exprs))
    ]
    return [
        DictionaryPair(*contents[subset : subset + 2])
        for subset in range(0, len(count_exprs), 2)
    ]


def _log_likelihood_ratio(
    counts: Column, sizes: list[int], target: int, other: int
) -> Column:
    """Return a segment's log-likelihood ratio for subset `target` vs. `other`, or null unless lift > `MIN_LIFT`."""
    if not sizes[target] or not sizes[other]:
        return F.lit(None).cast("double")
    pair = (target, other)
    pooled_rate = (counts[target] + counts[other]) / (sizes[target] + sizes[other])
    terms = [
        F.zeroifnull(counts[i] * F.log(F.try_divide(counts[i] / sizes[i], pooled_rate)))
        for i in pair
    ]
    return F.when(
        counts[target] / sizes[target] > MIN_LIFT * counts[other] / sizes[other],
        terms[0] + terms[1],
    )


def _out_of_fold_features(
    sample_df: DataFrame, fold_dictionaries: list[DictionaryPair]
) -> np.ndarray:
    """Return a (label, *features) row per sampled text, using the dictionaries trained with its fold held out."""

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, dictionaries in enumerate(fold_dictionaries):
                fold_rows = batch.filter(pc.equal(batch["fold"], fold))
                for block in iter_text_blocks(fold_rows["text"]):
                    features = dictionaries.evidence(
                        encode_words(fold_rows["text"][block])
                    )
                    yield pa.record_batch(
                        [fold_rows["label"][block], *features.T],
                        ["label", "best", "mean"],
                    )

    return np.array(
        sorted(
            sample_df.mapInArrow(
                compute_features, "label int, best double, mean double"
            ).collect()
        )
    ).reshape(-1, 3)


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    shingles = hash_shingles(hash_words(texts), 3)
    return pa.array(
        [
            hashes.view(np.int64).min(initial=np.iinfo(np.int64).max)
            for hashes in shingles.each()
        ]
    )


def _distinct_codes(texts: pa.Array) -> pa.Array:
    codes = [
        pc.unique(hashes.view(np.int64).ravel())
        for hashes in encode_words(texts).each()
    ]
    return to_list_array(
        pa.concat_arrays(codes), sizes_to_offsets(list(map(len, codes)))
    )
