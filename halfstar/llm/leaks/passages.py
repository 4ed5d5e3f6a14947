"""Query an index of benchmark items with each passage of a document and verify the candidate matches."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import sizes_to_offsets, rolling_hash, spread
from halfstar.llm.leaks.wand import InvertedIndex
from halfstar.llm.words import RaggedHashes, hash_words

LEAK_TYPE = "struct<item_id: bigint, bm25: double, overlap: double, question_overlap: double, answer_overlap: double>"
# Fraction of the score threshold that common terms are assumed to contribute until a block of items is scored.
DEFERRED_SHARE = 0.5
_SHARES = ("bm25", "overlap", "question_overlap", "answer_overlap")
_LEAK_LISTS = pa.list_(
    pa.struct([("item_id", pa.int64()), *((name, pa.float64()) for name in _SHARES)])
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a leak of a benchmark item.

    The passage must reach `min_bm25` of the item's BM25 score against itself. Shared n-grams of `run_words` words must
    then cover `min_overlap` of the item's words, and at least `min_words` words (all of them for a shorter item).
    Passages start at least `stride` words apart and overlap by 1.25 times the length of the longest item.
    """

    min_bm25: float = 0.35
    min_overlap: float = 0.5
    min_words: int = 10
    run_words: int = 5
    stride: int = 96

    def __post_init__(self) -> None:
        if (
            min(
                self.min_bm25,
                self.min_overlap,
                self.min_words,
                self.run_words,
                self.stride,
            )
            <= 0
        ):
            raise ValueError(f"All settings must be positive: {self}")


class PassageSearch:
    """An inverted index over a non-empty table from `compute_bm25_weights`, with the items' words for verification."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        words = items["words"].combine_chunks()
        postings = items["postings"].combine_chunks()
        terms, weights = (field.to_numpy() for field in postings.flatten().flatten())
        item_lengths = words.value_lengths().to_numpy()
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        self.n_question = items["n_question"].to_numpy()
        self.words = RaggedHashes(
            words.flatten().to_numpy().view(np.uint64), sizes_to_offsets(item_lengths)
        )
        item_indices = postings.value_parent_indices().to_numpy()
        self.index = InvertedIndex.of(
            terms.view(np.uint64), item_indices, weights, DEFERRED_SHARE * rule.min_bm25
        )
        self.margin = int(item_lengths.max()) * 5 // 4
        self.stride = max(rule.stride, self.margin)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return a list of `LEAK_TYPE` per text, keeping the highest-overlap match for each leaked item."""
        best_matches = [{} for _ in range(len(texts))]
        for text_index, item_index, leak in sorted(
            self._verified(hash_words(texts)), key=lambda hit: hit[2]["overlap"]
        ):
            best_matches[text_index][item_index] = leak
        return pa.array([list(leaks.values()) for leaks in best_matches], _LEAK_LISTS)

    def _verified(self, words: RaggedHashes) -> Iterator[tuple[int, int, dict]]:
        n_passages = (
            np.maximum(np.diff(words.bounds) - self.margin - 1, 0) // self.stride + 1
        )
        text_indices, passage_positions = spread(n_passages)
        starts = words.bounds[text_indices] + passage_positions * self.stride
        ends = np.minimum(
            starts + self.stride + self.margin, words.bounds[text_indices + 1]
        )
        passage_indices, word_positions = spread(ends - starts)
        term_ids = self.index.term_numbers(words.hashes)[
            starts[passage_indices] + word_positions
        ]

        for passage_index, item_index, score in zip(
            *self.index.retrieve(passage_indices, term_ids, self.rule.min_bm25),
            strict=True,
        ):
            covered = self._covered_words(
                item_index, words.hashes[starts[passage_index] : ends[passage_index]]
            )
            if covered.sum() >= max(
                self.rule.min_overlap * len(covered),
                min(self.rule.min_words, len(covered)),
            ):
                masks = covered, *np.split(covered, [self.n_question[item_index]])
                metrics = score, *(mask.mean() if len(mask) else None for mask in masks)
                yield text_indices[passage_index], item_index, dict(
                    zip(_SHARES, metrics, strict=True),
                    item_id=self.item_ids[item_index],
                )

    def _covered_words(self, item_index: int, passage: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the item's words that are covered by an n-gram shared with the passage."""
        words = self.words.hashes[
            self.words.bounds[item_index] : self.words.bounds[item_index + 1]
        ]
        width = self.rule.run_words
        passage_ngrams = set(rolling_hash(passage, width).tolist())
        return np.convolve(
            [ngram in passage_ngrams for ngram in rolling_hash(words, width).tolist()],
            np.ones(width, bool),
        )
