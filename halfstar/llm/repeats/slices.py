"""Column expressions for removing byte spans. A span is a struct (start, end) of 0-based offsets, `end` exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_UTF8_CHAR_BYTES = 4


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. A binary column referenced in a lambda is copied per element."""
    return F.transform(F.array(value), func)[0]


def remove_spans(data: Column, spans: Column) -> Column:
    """Return `data` without the bytes in `spans`, which must be sorted and disjoint."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))

    def extract_gaps(buffer: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: buffer.substr(start + 1, end - start).cast("string"),
        )

    # These casts preserve the bytes, even if they are not valid UTF-8.
    return F.array_join(bind_once(data, extract_gaps), "").cast("binary")


def align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Shrink byte spans so that they cover only complete UTF-8 characters."""

    def shrink_span(buffer: Column, span: Column) -> Column:
        start = _nearest_char_boundary(buffer, span["start"], +1)
        return F.struct(
            start.alias("start"),
            F.greatest(start, _nearest_char_boundary(buffer, span["end"], -1)).alias(
                "end"
            ),
        )

    return bind_once(
        data, lambda buffer: F.transform(spans, lambda span: shrink_span(buffer, span))
    )


def _nearest_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest offset in `direction` that is not a UTF-8 continuation byte."""
    candidates = [
        offset + direction * distance for distance in range(_MAX_UTF8_CHAR_BYTES)
    ]
    return F.coalesce(
        *[
            F.when(~data.substr(i + 1, F.lit(1)).between(b"\x80", b"\xbf"), i)
            for i in candidates
        ],
        offset
    )
