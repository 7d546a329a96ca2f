"""Column expressions for daily time series stored as arrays."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    get,
    lit,
    sequence,
    shiftright,
    size,
    split,
    transform,
    zeroifnull,
    zip_with,
)


def date_array(days: Iterable[date]) -> Column:
    """Build an array literal of dates."""
    return _constant_array([day.isoformat() for day in days], "date")


def int_array(numbers: Iterable[int]) -> Column:
    """Build an array literal of integers."""
    return _constant_array([str(number) for number in numbers], "int")


def long_array(numbers: Iterable[int]) -> Column:
    """Build an array literal of 64-bit integers."""
    return _constant_array([str(number) for number in numbers], "bigint")


def double_array(numbers: Iterable[float]) -> Column:
    """Build an array literal of doubles."""
    return _constant_array([repr(float(number)) for number in numbers], "double")


def _constant_array(items: list[str], element_type: str) -> Column:
    # Spark constant-folds this into one literal; `F.lit(list)` would make one JVM call per element.
    string_array = split(lit(",".join(items)), ",") if items else array()
    return string_array.cast(f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    The optimizer may otherwise inline a derived column into a lambda, where it would be evaluated once per element.
    """
    return transform(array(value), body)[0]


def elements(values: Column, start: Column, stop: Column) -> Column:
    """Slice an array over `[start, stop)`, with nulls for out-of-bounds indices. Requires `stop > start`.

    Intended for use in lambdas, where `F.slice` scans the array from the beginning on every call.
    """
    return transform(sequence(start, stop - 1), lambda index: get(values, index))


def array_sum(counts: Column) -> Column:
    """Sum an integer array, treating nulls as 0."""
    return aggregate(
        counts, lit(0).cast("bigint"), lambda total, count: total + zeroifnull(count)
    )


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy `predicate`."""
    return size(F.filter(values, predicate))


def array_diff(totals: Column, before_first: Column | None = None) -> Column:
    """Compute the differences between consecutive elements; null where either element is null.

    `before_first` is the lag value for the first element. If omitted, the first difference is null.
    """
    initial = lit(None) if before_first is None else before_first
    lagged = F.slice(concat(array(initial.cast("bigint")), totals), 1, size(totals))
    return zip_with(totals, lagged, lambda total, previous: total - previous)


def sorted_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array without nulls, averaging the middle two values if the length is even."""
    length = size(sorted_values)
    return (
        get(sorted_values, shiftright(length - 1, 1))
        + get(sorted_values, shiftright(length, 1))
    ) / 2
