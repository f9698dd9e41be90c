"""Column expressions for locating regex matches and replacing spans in text.

Offsets are zero-based code point positions, and ends are exclusive. All operations are row-local
and take near-linear time in the text length, regardless of the number of matches. Patterns should
use possessive quantifiers and start at the beginning of a run of characters, so that long runs do
not cause stack overflows or quadratic time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` references it inside loops."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan with an associative operation, doubling the stride each pass."""

    def step(acc: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            acc,
            lambda v, i: F.when(i >= stride, combine(v, acc[i - stride])).otherwise(v),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1), array, step
        )

    return let(values, scan)


def find_matches(
    text: Column, kind: str, pattern: str, prefilter: Column | None = None
) -> Column:
    """Return the leftmost non-overlapping matches in ``text``, which must not be null.

    Each match is a struct of ``kind``, ``start``, ``end``, ``value``, and the context ``before``
    and ``after`` it, which stops at the neighbouring match. ``prefilter`` is a cheap predicate that
    must be true for any text containing a match.
    """

    def locate(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(lengths, lambda a, b: a + b), build_span)

    def with_offsets(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: locate(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    search_text = text if prefilter is None else F.when(prefilter, text).otherwise("")
    return let(F.regexp_extract_all(search_text, F.lit(pattern), 0), with_offsets)


def sort_spans(spans: Column, kinds: Sequence[str], kind_first: bool) -> Column:
    """Sort spans by start, then by kind in ``kinds`` order; ``kind_first`` swaps the two keys."""

    def add_sort_key(span: Column) -> Column:
        keys = [F.array_position(F.lit(list(kinds)), span.kind), span.start]
        first, second = keys if kind_first else reversed(keys)
        return F.struct(
            first.alias("first"), second.alias("second"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``<KIND>``. Overlapping spans merge and take the first span's kind."""
    bom = F.lit(b"\x00\x00\xfe\xff")

    def rebuild(utf32: Column, spans: Column, max_ends: Column) -> Column:
        def gap_before(i: Column, end: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = F.decode(
                F.concat(bom, utf32.substr(start * 4 + 1, (end - start) * 4)), "UTF-32"
            )
            return F.when(end >= start, gap)

        def render(span: Column, i: Column) -> Column:
            return F.concat(
                gap_before(i, span.start), F.lit("<"), F.upper(span.kind), F.lit(">")
            )

        return F.concat_ws(
            "", F.transform(spans, render), gap_before(F.size(spans), F.length(text))
        )

    def replace_sorted(spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not have to scan the text from the beginning.
        max_ends = prefix_scan(spans["end"], F.greatest)
        return let(
            F.encode(text, "UTF-32"),
            lambda t: let(max_ends, lambda e: rebuild(t, spans, e)),
        )

    def to_sortable(span: Column) -> Column:
        fields = {
            "start": span.start,
            "short": -span.end,
            "end": span.end,
            "kind": span.kind,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    replaced = let(F.sort_array(F.transform(spans, to_sortable)), replace_sorted)
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
