"""Column functions that process documents in size-bounded blocks, without a shuffle."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.arrays import bounded_slices

BLOCK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 256


def clean_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about `block_bytes` bytes. An oversized text is never split and is the last in its block."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, block_bytes)


def map_text(
    text: Column | str,
    block_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `block_fn` to blocks of cleaned text in an Arrow UDF. It must return one `return_type` value per text."""

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts, block_bytes):
                yield block_fn(texts[block])

    return F.arrow_udf(map_blocks, return_type)(clean_text(text))
