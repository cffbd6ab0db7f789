"""Gap detection, gap filling and spike detection within individual series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import add_once
from monthwise.functions.arrays import inclusive_range, sorted_quantile
from monthwise.operators.series import (
    build_monthly_series,
    values_at_offsets,
    observed_elements,
    explode_observed_spans,
    position_date,
)


def find_gaps(panel: DataFrame) -> DataFrame:
    """Return each run of missing months between two observations, with the values on either side."""
    gap_start = F.col("position") + 1
    gap_end = F.col("next_position") - 1
    return (
        explode_observed_spans(build_monthly_series(panel))
        .filter(gap_start <= gap_end)
        .select(
            "zip",
            position_date(gap_start).alias("gap_start"),
            position_date(gap_end).alias("gap_end"),
            (gap_end - gap_start + 1).alias("gap_months"),
            F.col("value").alias("value_before"),
            F.col("next_value").alias("value_after"),
        )
    )


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Forward-fill and linearly interpolate every month from a zip's first to last observation."""
    value, offset = F.col("value"), F.col("later")
    months_to_next = F.col("next_position") - F.col("position")
    interpolated = value + (F.col("next_value") - value) * offset / months_to_next
    return (
        explode_observed_spans(build_monthly_series(panel))
        .withColumn(
            "later", F.explode(inclusive_range(0, F.zeroifnull(months_to_next - 1)))
        )
        .select(
            "zip",
            position_date(F.col("position") + offset).alias("month_of"),
            (offset == 0).alias("is_observed"),
            value.alias("carried"),
            F.when(offset == 0, value).otherwise(interpolated).alias("interpolated"),
        )
    )


def detect_spikes(
    panel: DataFrame,
    window_radius: int = 6,
    factor: float = 2.0,
    min_neighbours: int = 4,
) -> DataFrame:
    """Return observations more than `factor` times above or below their neighbours' median."""
    value = F.col("value")
    median = F.col("local_median")
    neighbours = values_at_offsets(
        offset for offset in range(-window_radius, window_radius + 1) if offset
    )

    def is_outlier(low: Column, high: Column) -> Column:
        return (value > low * factor) | (value < high / factor)

    # The median lies between the min and max, so this cheap pre-filter avoids almost every sort.
    candidates = observed_elements(build_monthly_series(panel)).filter(
        is_outlier(F.least(*neighbours), F.greatest(*neighbours))
    )
    return (
        add_once(candidates, around=F.sort_array(F.array_compact(F.array(*neighbours))))
        .withColumn("local_median", sorted_quantile("around", 50))
        .withColumn("neighbours", F.array_size("around"))
        .filter(
            (F.col("neighbours") >= min_neighbours)
            & (median > 0)
            & is_outlier(median, median)
        )
        .select(
            "zip",
            position_date().alias("month_of"),
            value.alias("median_value"),
            median,
            "neighbours",
        )
    )
