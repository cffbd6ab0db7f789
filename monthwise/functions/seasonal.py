"""Seasonal naive baseline: repeat the last season, shifted by a quantile of seasonal differences.

`values` holds one element per month and `origin` is the zero-based index of the last month that
the forecast may use. It may be out of bounds. Values after the origin never leak into a forecast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.arrays import inclusive_range
from monthwise.functions.columns import ColumnOrInt, ColumnOrName, as_column


def seasonal_differences(values: ColumnOrName, season_length: ColumnOrInt) -> Column:
    """Return each value minus the value one season earlier, or NaN if either is missing.

    An array without nulls can be sliced and sorted without boxing, which backtests do repeatedly.
    """
    nan = F.lit(math.nan)
    return F.transform(
        values,
        lambda value, i: F.coalesce(value - F.get(values, i - season_length), nan),
    )


def valid_differences_in_context(
    diffs: ColumnOrName, origin: ColumnOrName, context_length: ColumnOrInt
) -> Column:
    """Return the non-NaN `seasonal_differences` in the `context_length` months up to the origin."""
    zero, end = F.lit(0), as_column(origin) + 1
    start = F.greatest(end - context_length, zero)
    return F.array_remove(
        F.slice(diffs, start + 1, F.greatest(end - start, zero)), math.nan
    )


def seasonal_base(
    values: ColumnOrName,
    origin: ColumnOrName,
    season_length: ColumnOrInt,
    step: ColumnOrName,
) -> Column:
    """Return the value from the last season that corresponds to a one-based forecast step."""
    return F.get(
        values,
        as_column(origin) - (season_length - 1) + (as_column(step) - 1) % season_length,
    )


def seasonal_path(
    values: ColumnOrName,
    origin: ColumnOrName,
    season_length: int,
    shift: ColumnOrName,
    horizon: int,
) -> Column:
    """Return an array with one forecast per step, null where the base or the shift is null."""
    return F.transform(
        inclusive_range(1, horizon),
        lambda step: seasonal_base(values, origin, season_length, step)
        + as_column(shift),
    )
