"""Numeric validation and null-safe arithmetic."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.columns import ColumnOrName, as_column

# exp(x) is finite and positive for abs(x) <= MAX_LOG.
MAX_LOG = 700.0


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is finite, preserving nulls. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_positive(value: ColumnOrName) -> Column:
    """Check whether the value is finite and strictly positive."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and strictly positive, otherwise null."""
    return F.when(is_positive(value), as_column(value))


def null_if_out_of_range(value: Column, limit: float) -> Column:
    """Return the value if it is within [-limit, limit], otherwise null."""
    return F.when(F.abs(value) <= limit, value)


def clamp(value: ColumnOrName, limit: float) -> Column:
    """Clamp a non-null value to [-limit, limit]."""
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def to_significant_digits(value: ColumnOrName, digits: int = 12) -> Column:
    """Round to significant digits so that sums compare equal regardless of summation order."""
    return F.format_string(f"%.{digits - 1}e", value).try_cast("double")


def count_non_null(columns: Sequence[Column]) -> Column:
    """Count the non-null values across the given columns in each row."""
    one, zero = F.lit(1), F.lit(0)
    return reduce(operator.add, (F.nvl2(column, one, zero) for column in columns))


def sum_non_null(columns: Sequence[Column]) -> Column:
    """Sum the given columns in each row, treating nulls as zero."""
    zero = F.lit(0.0)
    return reduce(operator.add, (F.coalesce(column, zero) for column in columns))
