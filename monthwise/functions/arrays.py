"""Column expressions over an array of series values. Positions are zero-based."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.columns import ColumnOrInt, ColumnOrName, as_column


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Create an array literal of numbers, strings or structs (given as dicts)."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def array_length(values: ColumnOrName) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def array_count_non_null(values: ColumnOrName) -> Column:
    """Count the non-null elements."""
    return F.array_size(F.array_compact(values))


def non_null_positions(values: ColumnOrName) -> Column:
    """Return the positions of the non-null elements in ascending order."""
    return F.array_compact(F.transform(values, lambda x, i: F.when(x.isNotNull(), i)))


def array_sum(
    values: ColumnOrName, func: Callable[[Column], Column] = as_column
) -> Column:
    """Apply `func` to each element and sum the results, ignoring nulls."""
    zero = F.lit(0.0)
    return F.aggregate(values, zero, lambda acc, x: acc + F.coalesce(func(x), zero))


def array_head(values: ColumnOrName, count: ColumnOrInt) -> Column:
    """Return the first `count` elements, or the whole array if it is shorter."""
    return F.slice(values, 1, F.greatest(F.lit(count), F.lit(0)))


def null_array(count: Column) -> Column:
    """Create an array of `count` nulls, or an empty array if `count` is not positive."""
    return F.array_repeat(F.lit(None).cast("double"), count)


def pad_with_nulls(values: ColumnOrName, count: Column) -> Column:
    """Right-pad the array with nulls to at least `count` elements."""
    return F.concat(values, null_array(count - F.array_size(values)))


def inclusive_range(start: ColumnOrInt, end: ColumnOrInt) -> Column:
    """Return the integers from `start` to `end`, inclusive."""
    return F.sequence(F.lit(start), F.lit(end))


def quantile_rank(count: ColumnOrName, percentile: int) -> Column:
    """Return the one-based rank of `percentile` among `count` values (nearest-rank method).

    Multiply the integers before dividing, so floating-point error cannot round up an exact rank.
    """
    return F.ceil(as_column(count) * percentile / 100)


def sorted_quantile(sorted_values: ColumnOrName, percentile: int) -> Column:
    """Return the nearest-rank percentile of an array sorted ascending, or null if it is empty."""
    return F.get(
        sorted_values,
        quantile_rank(F.array_size(sorted_values), percentile).cast("int") - 1,
    )


def sorted_median(sorted_values: ColumnOrName) -> Column:
    """Return the median of a sorted array, averaging the two middle elements for even lengths."""
    upper_middle = F.get(sorted_values, F.shiftright(F.array_size(sorted_values), 1))
    return sorted_quantile(sorted_values, 50) / 2 + upper_middle / 2
