"""Column expressions for locating regex matches and masking spans.

Offsets are zero-based code point positions with exclusive ends. Runtime is nearly linear in the
text length, regardless of the number of matches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

CONTEXT_CHARS = 80


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as an array of `(start, end, value, before, after)`.

    `before` and `after` hold up to `CONTEXT_CHARS` of context, stopping at the adjacent match. The pattern
    must not match an empty string. Null text has no matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            _prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda end, index: struct(
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return let(
        regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0), locate_matches
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each `(kind, start, end)` span with a `[KIND]` placeholder.

    Spans must be sorted by start. Overlapping spans are merged and use the first span's placeholder.
    """

    def apply_masks(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[index],
                concat(slice_text(max_ends[index], span["start"]), mask),
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    ends = _prefix_scan(concat(array(lit(0)), spans["end"]), greatest)
    masked_text = let(
        split(text, ""),
        lambda chars: let(ends, lambda max_ends: apply_masks(chars, max_ends)),
    )
    return when(size(spans) > 0, masked_text).otherwise(text)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan over an array of non-negative integers, doubling the stride on each pass."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return transform(
            totals,
            lambda total, index: combine(
                total, coalesce(get(totals, index - stride), lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        passes = sequence(lit(0), ceil(log2(size(values) + 1)))
        return aggregate(
            transform(passes, lambda power: F.pow(2, power).cast("int")),
            values,
            scan_step,
        )

    return let(numbers, scan)
