"""Forecast error aggregates. They ignore nulls and return null if there are no non-null errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.columns import ColumnOrName


def sum_squared_errors(error: ColumnOrName) -> Column:
    """Sum of squared errors."""
    return F.sum(F.pow(error, 2))


def rmse(error: ColumnOrName) -> Column:
    """Root mean squared error."""
    return F.sqrt(F.avg(F.pow(error, 2)))


def mae(error: ColumnOrName) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(error))


def pooled_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Overall mean from pre-aggregated group totals and counts."""
    return F.try_divide(F.sum(total), F.sum(count))


def fraction_true(condition: Column) -> Column:
    """Fraction of rows where the condition is true, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))
