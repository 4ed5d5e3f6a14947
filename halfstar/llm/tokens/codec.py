"""BPE encoding and decoding of whole documents, producing the same token ids as the tokenizers library.

Each task builds a pair index over the distinct words in a block of its partition, and applies each merge rule to all
of its occurrences in one step. There is no shuffle, so duplicate documents and skewed sources add no extra cost.

Every input row produces one output row, regardless of doc_id. Null text is treated as empty. There is no truncation
or padding, no tokens are added, and a special token's string inside a text is encoded as that token.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    to_binary_array,
    to_list_array,
    bounded_slices,
    sizes_to_offsets,
    flatten_bytes,
)
from halfstar.llm.blocks import clean_text, map_text, iter_text_blocks
from halfstar.llm.tokens.pretokens import pretokenize
from halfstar.llm.tokens.vocabulary import Vocabulary

# Bytes of text per pair index. Larger blocks have fewer distinct words per byte.
INDEX_BYTES = 16 << 20
_ID_BATCH_SIZE = 1 << 19


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document and return (doc_id, token_ids)."""
    token_ids = map_text(
        "text", partial(encode_block, vocabulary), "array<int>", INDEX_BYTES
    )
    return docs.select("doc_id", token_ids.alias("token_ids"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each (doc_id, token_ids) row to (doc_id, text), including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. If the vocabulary has no decoder,
    the raw token strings are joined with spaces.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            yield from (
                _decode_block(vocabulary, block) for block in _iter_id_blocks(token_ids)
            )

    text = F.arrow_udf(decode_batches, "string")(
        F.col("token_ids").cast("array<bigint>")
    )
    return encoded_df.select("doc_id", text.alias("text"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (doc_id, packed_ids, decoded): the token ids as little-endian 32-bit integers, and their decoded text.

    Encoding and decoding run in a single pass, so a whole corpus can be checked for lossy tokenization.
    """

    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts, INDEX_BYTES):
                for token_ids in _iter_id_blocks(
                    encode_block(vocabulary, texts[block])
                ):
                    columns = [
                        _pack_token_ids(token_ids),
                        _decode_block(vocabulary, token_ids),
                    ]
                    yield pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    result = F.arrow_udf(round_trip_batches, "packed_ids binary, decoded string")(
        clean_text("text")
    )
    return docs.select("doc_id", result.alias("trip")).select("doc_id", "trip.*")


def encode_block(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text."""
    pretokens = pretokenize(texts, vocabulary)
    special_ids = pa.array(
        [[token_id] for token_id in vocabulary.special_ids.values()],
        pa.list_(pa.int32()),
    )
    ids_by_pretoken = pa.concat_arrays(
        [special_ids, to_list_array(*merge_words(vocabulary, pretokens.words))]
    )
    return pretokens.texts.chained(pretokens.chunks.chained(ids_by_pretoken))


def merge_words(
    vocabulary: Vocabulary, words: pa.BinaryArray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to non-empty pre-tokens and return a flat array of token ids with per-pre-token offsets."""
    data, offsets = flatten_bytes(words)
    symbols = vocabulary.inner_byte_ids[data]
    last_positions = offsets[1:] - 1
    symbols[last_positions] = vocabulary.final_byte_ids[data[last_positions]]
    return vocabulary.merges.apply(symbols, offsets)


def _decode_block(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.StringArray:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    is_known = (ids >= 0) & (ids < len(vocabulary.renderings))
    tokens = to_list_array(
        vocabulary.renderings.take(ids[is_known]),
        sizes_to_offsets(is_known)[sizes_to_offsets(_sequence_lengths(token_ids))],
    )
    joined = pc.binary_join(tokens, vocabulary.separator).to_pylist()
    return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _pack_token_ids(token_ids: pa.ListArray) -> pa.BinaryArray:
    return to_binary_array(
        token_ids.flatten().to_numpy().astype("<u4").view(np.uint8),
        4 * sizes_to_offsets(_sequence_lengths(token_ids)),
    )


def _iter_id_blocks(token_ids: pa.ListArray) -> Iterator[pa.ListArray]:
    return (
        token_ids[block]
        for block in bounded_slices(_sequence_lengths(token_ids), _ID_BATCH_SIZE)
    )


def _sequence_lengths(token_ids: pa.ListArray) -> np.ndarray:
    return token_ids.value_lengths().fill_null(0).to_numpy()
