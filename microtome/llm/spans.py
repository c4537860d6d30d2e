"""Column expressions for text spans: arrays of structs with ``kind``, ``start`` and ``end``.

Offsets are zero-based code point positions with an exclusive end. All expressions operate on a
single row, and none is quadratic in the text length or the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT_CHARACTERS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sums or maxima of an array of non-negative numbers.

    Uses a Hillis-Steele scan, which doubles the lookback distance on each pass. Appending one
    element at a time would copy the array repeatedly.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        distance = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - distance), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(steps, array, scan_step)

    return let(values, scan)


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Return a span for each leftmost non-overlapping match of ``pattern``.

    The pattern must not match the empty string. Each span also has the matched ``value`` and up to
    40 characters of context ``before`` and ``after`` it, truncated at adjacent matches. ``text`` is
    evaluated twice, so it should be cheap to compute.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, operator.add),
            lambda end, i: F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        unmatched_parts = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(unmatched_parts, lambda gaps: build_spans(values, gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum.

    Spans must be sorted by start.
    """
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a ``[KIND]`` placeholder. Spans must be sorted by start.

    Overlapping spans merge into one placeholder with the first span's kind. Null text stays null.
    """

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_span_with_prefix(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            no_overlap = span["start"] >= max_ends[i]
            return F.when(
                no_overlap,
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(
            F.array_join(F.transform(spans, render_span_with_prefix), ""), suffix
        )

    redacted = let(
        F.split(text, ""),
        lambda chars: let(
            max_preceding_ends(spans), lambda max_ends: replace_spans(chars, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
