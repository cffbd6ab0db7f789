"""Approximate aggregations using mergeable sketches, whose size does not grow with group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import aggregate_levels
from monthwise.functions.months import MONTHS_PER_YEAR, month_label
from monthwise.operators.series import filter_valid_values
from monthwise.settings import QUANTILES

# 2^14 HLL registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a normalized rank error below 0.3% with 99% confidence.
QUANTILE_SKETCH_SIZE = 1000


def estimate_value_quantiles(panel: DataFrame) -> DataFrame:
    """Estimate monthly value quantiles per state, and nationwide by merging the state sketches."""
    state_sketches = (
        filter_valid_values(panel)
        # With many sketches, Spark sorts rows by grouping key; a leading hash makes that sort cheap.
        .groupBy(F.xxhash64("month", "state"), "month", "state").agg(
            F.kll_sketch_agg_double("median_value", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            )
        )
    )
    merged_sketches = aggregate_levels(
        state_sketches,
        "geo_level",
        {"state": ["month", "state"], "country": ["month"]},
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    return merged_sketches.select(
        "geo_level",
        "state",
        month_label("month").alias("year_month"),
        F.kll_sketch_get_n_double("sketch").alias("row_count"),
        *(
            F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
                name
            )
            for name, percentile in QUANTILES.items()
        ),
    )


def build_series_sketches(panel: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch of zips with valid values, per state and year."""
    year = F.floor(F.col("month") / MONTHS_PER_YEAR).cast("int")
    return (
        filter_valid_values(panel)
        # Hash the zip because sketches ignore empty strings.
        .groupBy(
            "state", year.alias("calendar_year"), F.xxhash64("zip").alias("series")
        )
        .count()
        .groupBy("state", "calendar_year")
        .agg(
            F.sum("count").alias("row_count"),
            F.hll_sketch_agg("series", DISTINCT_SKETCH_BITS).alias("zips"),
        )
    )


def estimate_distinct_series(sketches: DataFrame) -> DataFrame:
    """Estimate distinct zips per state and year, per state, per year, and overall.

    `sketches` is the output of `build_series_sketches`.
    """
    grouping_sets = {
        "state_year": ["state", "calendar_year"],
        "state": ["state"],
        "year": ["calendar_year"],
        "all": [],
    }
    return aggregate_levels(
        sketches,
        "scope",
        grouping_sets,
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("zips")).alias("approx_zips"),
    ).select("scope", "state", "calendar_year", "row_count", "approx_zips")
