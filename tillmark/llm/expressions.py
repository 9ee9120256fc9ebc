"""Column expression helpers for text processing, using only built-in Spark functions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    nvl,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda x: body(x))[0]


def case_when(
    cases: Iterable[tuple[Column, Column]], otherwise: Column | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition."""
    (condition, value), *remaining_cases = cases
    expr = when(condition, value)
    for condition, value in remaining_cases:
        expr = expr.when(condition, value)
    return expr if otherwise is None else expr.otherwise(otherwise)


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of an integer array.

    Uses a Hillis-Steele scan (doubling strides) to avoid copying the array for each element.
    """

    def add_stride(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(sums, lambda x, i: x + nvl(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        max_power = floor(log2(greatest(size(values), lit(1))))
        return aggregate(sequence(lit(0), max_power), values, add_stride)

    return let(numbers, scan)


def interleave(segments: Column, separators: Column) -> Column:
    """Concatenate the segments, each followed by its separator. This is the inverse of ``split``."""
    return array_join(
        zip_with(
            segments, separators, lambda segment, sep: concat_ws("", segment, sep)
        ),
        "",
    )


def find_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value)`` structs.

    Offsets are zero-based and measured in code points.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, prefix_sums(offset_deltas), _make_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def _make_span(value: Column, end: Column) -> Column:
    return struct(
        (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
    )
