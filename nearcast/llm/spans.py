"""Column expressions that locate every match of a regular expression, using only built-in functions."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_POWERS_OF_TWO = f"array({', '.join(str(1 << bit) for bit in range(31))})"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; a lambda would otherwise re-evaluate it for each element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes; appending to an array would take O(n^2) steps."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.filter(F.expr(_POWERS_OF_TWO), lambda stride: stride < F.size(initial)),
            initial,
            scan_step,
        )

    return let(values, scan)


def find_all(
    text: Column, pattern: Column, measure: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost, non-overlapping matches of `pattern`, which must not match the empty string.

    Each match is a struct: `value`; the `start` and exclusive `end` offsets, in the units of `measure`;
    and the text `before` and `after` it, up to the adjacent matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = running(
            F.transform(matches, lambda value, i: measure(gaps[i]) + measure(value)),
            operator.add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                matches[i].alias("value"),
                (end - measure(matches[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), build_spans_or_empty)
