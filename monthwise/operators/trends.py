"""Per-series growth and seasonality. Lags are in calendar months, and gaps are never filled."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import add_once
from monthwise.functions.arrays import inclusive_range, array_sum
from monthwise.functions.months import MONTHS_PER_YEAR
from monthwise.functions.numbers import count_non_null, sum_non_null
from monthwise.operators.series import (
    build_monthly_series,
    values_at_offsets,
    observed_elements,
    position_date,
    build_series_with_features,
)
from monthwise.settings import TIMELINE, Timeline


def compute_growth(panel: DataFrame) -> DataFrame:
    """Compute monthly and yearly growth and the trailing 12-month mean per positive observation."""
    value = F.col("value")
    prev_year_value, *trailing_values = values_at_offsets(range(-MONTHS_PER_YEAR, 1))
    prev_month_value = trailing_values[-2]
    trailing_count = count_non_null(trailing_values)
    return observed_elements(build_monthly_series(panel, positive=True)).select(
        "zip",
        position_date().alias("month_of"),
        value.alias("median_value"),
        (value / prev_month_value - 1).alias("monthly_growth"),
        (value / prev_year_value - 1).alias("yearly_growth"),
        (sum_non_null(trailing_values) / trailing_count).alias("trailing_mean"),
        trailing_count.alias("trailing_months"),
    )


def _centred_moving_average(_: Column, at: Column) -> Column:
    """Return the 2x12 moving average of `target` at index `at`; null unless all 13 months exist."""
    half_window = MONTHS_PER_YEAR // 2
    first, *inner, last = (
        F.get("target", at + offset) for offset in range(-half_window, half_window + 1)
    )
    return reduce(operator.add, inner, (first + last) / 2) / MONTHS_PER_YEAR


def _ratios_to_trend(calendar_month: Column) -> Column:
    """Return a zero-based calendar month's value-to-trend ratio for every year that has both."""
    first_position = F.pmod(calendar_month - F.col("start"), MONTHS_PER_YEAR)
    positions = F.sequence(
        first_position, first_position + F.array_size("target"), F.lit(MONTHS_PER_YEAR)
    )
    ratios = F.transform(
        positions, lambda index: F.get("target", index) / F.get("trends", index)
    )
    return F.array_compact(ratios)


def decompose(panel: DataFrame) -> DataFrame:
    """Apply classical multiplicative decomposition into trend, seasonal factor and remainder.

    A zip gets seasonal factors only if all twelve calendar months have one.
    """
    raw_factors = F.transform(
        F.transform(inclusive_range(0, MONTHS_PER_YEAR - 1), _ratios_to_trend),
        lambda ratios: F.try_divide(array_sum(ratios), F.array_size(ratios)),
    )
    mean_factor = (
        F.aggregate("factors", F.lit(0.0), lambda acc, factor: acc + factor)
        / MONTHS_PER_YEAR
    )
    trend = F.get("trends", "position")
    seasonal = F.get(
        "factors", (F.col("start") + F.col("position")) % MONTHS_PER_YEAR
    ) / F.col("mean_factor")
    return (
        build_monthly_series(panel, positive=True)
        .transform(add_once, trends=F.transform("target", _centred_moving_average))
        .transform(add_once, factors=raw_factors)
        .transform(add_once, mean_factor=mean_factor)
        .transform(observed_elements)
        .select(
            "zip",
            position_date().alias("month_of"),
            trend.alias("trend"),
            seasonal.alias("seasonal"),
            F.try_divide("value", trend * seasonal).alias("remainder"),
        )
    )


def compute_growth_by_holidays(
    panel: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Compute the mean and standard deviation of monthly log growth per state and holiday count.

    Only the training period is used.
    """
    cutoff = timeline.last_train
    series = build_series_with_features(
        panel, ["cnt_holidays"], cutoff, positive=True, labels=["state"]
    )
    (prev_month_value,) = values_at_offsets([-1])
    holiday_count = F.get("cnt_holidays", "position").cast("int")
    return (
        observed_elements(series)
        .filter(prev_month_value.isNotNull() & holiday_count.isNotNull())
        .withColumn("growth", F.ln(F.col("value") / prev_month_value))
        .groupBy("state", holiday_count.alias("cnt_holidays"))
        .agg(
            F.count("*").alias("months"),
            F.avg("growth").alias("mean_growth"),
            F.stddev_samp("growth").alias("sd_growth"),
        )
    )
