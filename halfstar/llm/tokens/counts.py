"""Exact token counts that skip BPE merges for words known to encode as a single token."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.blocks import map_text
from halfstar.llm.tokens.codec import INDEX_BYTES, merge_words
from halfstar.llm.tokens.pretokens import pretokenize
from halfstar.llm.tokens.vocabulary import Vocabulary


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens), where n_tokens is the length of `encode`'s output for the full text.

    Every input row produces one output row, regardless of doc_id. Null text is treated as empty. There is no shuffle.
    """
    n_tokens = map_text(
        "text",
        partial(_count_block, vocabulary, find_single_token_strings(vocabulary)),
        "bigint",
        INDEX_BYTES,
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))


def find_single_token_strings(vocabulary: Vocabulary) -> pa.BinaryArray:
    """Return the vocabulary strings that encode as a single token, verified by encoding each one on its own.

    Being in the vocabulary is not enough: earlier merges may segment a string so that its own rule never applies.
    """
    candidates = vocabulary.contents.filter(
        pc.not_equal(vocabulary.contents, b"")
    ).unique()
    _, offsets = merge_words(vocabulary, candidates)
    return candidates.filter(np.diff(offsets) == 1)


def _count_block(
    vocabulary: Vocabulary, whole: pa.BinaryArray, texts: pa.Array
) -> pa.Array:
    pretokens = pretokenize(texts, vocabulary)
    n_special = len(vocabulary.special_ids)
    counts = np.ones(n_special + len(pretokens.words), np.int64)
    indices_to_merge = np.flatnonzero(
        ~pc.is_in(pretokens.words, whole).to_numpy(zero_copy_only=False)
    )
    _, offsets = merge_words(vocabulary, pretokens.words.take(indices_to_merge))
    counts[n_special + indices_to_merge] = np.diff(offsets)
    return pa.array(pretokens.texts.totals(pretokens.chunks.totals(counts)))
