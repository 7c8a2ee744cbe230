"""Column expressions over arrays within a row. All run in O(n log n) time or better.

Positions are 0-based. A *span* is a struct with ``start`` and an exclusive ``end``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    get,
    isnotnull,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark would recompute it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct from its start and exclusive end positions."""
    return struct(start.alias("start"), end.alias("end"))


def positions_in(stretch: Column) -> Column:
    """Return the positions in a span, which must not be empty."""
    return sequence(stretch["start"], stretch["end"] - 1)


def equal_value_spans(values: Column) -> Column:
    """Return a span for each run of consecutive equal values."""

    def find_runs(items: Column) -> Column:
        def index_if_run_start(item: Column, i: Column) -> Column:
            return when(~item.eqNullSafe(get(items, i - 1)), i)

        def starts_to_spans(starts: Column) -> Column:
            return transform(
                starts,
                lambda start, i: span(
                    start, coalesce(get(starts, i + 1), F.size(items))
                ),
            )

        return let(
            F.filter(transform(items, index_if_run_start), isnotnull), starts_to_spans
        )

    return let(values, find_runs)


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums with a scan that doubles its stride at each step."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), log2(F.size(items) + 1).cast("int"))
        return aggregate(steps, items, scan_step)

    return let(numbers, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left["end"] < right["start"], lit(True))

        opening = F.filter(
            sorted_spans, lambda x, i: has_gap(get(sorted_spans, i - 1), x)
        )
        closing = F.filter(
            sorted_spans, lambda x, i: has_gap(x, get(sorted_spans, i + 1))
        )
        return zip_with(
            opening, closing, lambda first, last: span(first["start"], last["end"])
        )

    # Pairing sorted starts with sorted ends preserves coverage and eliminates nested spans.
    return let(
        zip_with(sort_array(spans["start"]), sort_array(spans["end"]), span),
        merge_sorted,
    )


def uncovered_spans(spans: Column, size: Column) -> Column:
    """Return the gaps in ``0..size`` not covered by the given sorted, disjoint spans."""
    gaps = zip_with(
        array_prepend(spans["end"], 0), array_append(spans["start"], size), span
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def covered_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])
