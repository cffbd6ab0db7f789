"""Aggregates for cities and larger areas, and zip rankings within each city.

Regular cities are shuffled as yearly blocks, with each city-year handled by a single task. Skewed
cities are range-partitioned instead, so their values are ranked across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import add_once, aggregate_levels, require_columns
from monthwise.core.ranking import rank_crowded, rank_ordinary, value_at_rank
from monthwise.core.skew import (
    SizedCheckpoint,
    checkpoint_and_measure,
    split_oversized_groups,
    estimate_num_tasks,
)
from monthwise.functions.arrays import (
    inclusive_range,
    quantile_rank,
    sorted_median,
    array_sum,
)
from monthwise.functions.months import MONTHS_PER_YEAR, month_start
from monthwise.functions.numbers import is_finite
from monthwise.operators.reshape import unpivot_months
from monthwise.operators.series import (
    build_period_blocks,
    filter_valid_values,
    explode_yearly_blocks,
)

_CITY_YEAR_KEYS = ["state", "city", "block"]
_CITY_MONTH_KEYS = [*_CITY_YEAR_KEYS, "month"]


def _group_by_zip_year(panel: DataFrame) -> SizedCheckpoint:
    """Group values into one block per city, zip and year, and checkpoint the result."""
    valid_rows = filter_valid_values(
        panel.filter(F.isnotnull("state") & F.isnotnull("city"))
    )
    yearly_blocks = build_period_blocks(
        valid_rows, ["state", "city", "zip"], ["median_value"]
    ).drop("start", "stop")
    return checkpoint_and_measure(yearly_blocks)


def _aggregate_regular_cities(yearly_blocks: DataFrame) -> DataFrame:
    def get_sorted_values(month_index: Column) -> Column:
        return F.sort_array(
            F.array_compact(
                F.transform("years", lambda block: F.get(block, month_index))
            )
        )

    def summarize_values(values: Column) -> Column:
        summary = F.struct(
            F.array_size(values).cast("bigint").alias("zips"),
            F.array_min(values).alias("min_value"),
            sorted_median(values).alias("median_value"),
            (array_sum(values) / F.array_size(values)).alias("mean_value"),
            F.array_max(values).alias("max_value"),
        )
        return F.when(F.array_size(values) > 0, summary)

    city_blocks = yearly_blocks.groupBy("city", "state", "block").agg(
        F.collect_list("median_value").alias("years")
    )
    monthly_stats = F.transform(
        F.transform(inclusive_range(0, MONTHS_PER_YEAR - 1), get_sorted_values),
        summarize_values,
    )
    return explode_yearly_blocks(
        add_once(city_blocks, months=monthly_stats), "months"
    ).select(*_CITY_MONTH_KEYS, "value.*")


def _aggregate_skewed_cities(yearly_blocks: DataFrame) -> DataFrame:
    values = explode_yearly_blocks(yearly_blocks.drop("zip"), "median_value")
    lower_median = value_at_rank("value", quantile_rank("size", 50))
    upper_median = value_at_rank("value", quantile_rank(F.col("size") + 1, 50))
    return (
        rank_crowded(values, _CITY_MONTH_KEYS, ["value"], size=F.count("*"))
        .groupBy(*_CITY_MONTH_KEYS)
        .agg(
            F.count("*").alias("zips"),
            F.min("value").alias("min_value"),
            (lower_median / 2 + upper_median / 2).alias("median_value"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )


def aggregate_by_city(panel: DataFrame) -> DataFrame:
    """Compute the zip count and the min, median, mean and max value per city and month."""
    regular, skewed = split_oversized_groups(_group_by_zip_year(panel), _CITY_YEAR_KEYS)
    monthly_stats = _aggregate_regular_cities(regular)
    if skewed is not None:
        monthly_stats = monthly_stats.unionByName(_aggregate_skewed_cities(skewed))
    stat_cols = ["zips", "min_value", "median_value", "mean_value", "max_value"]
    return monthly_stats.select(
        "state", "city", month_start("month").alias("month_of"), *stat_cols
    )


def rank_in_city(panel: DataFrame) -> DataFrame:
    """Rank zips by descending value per city and month, with each zip's ratio to the city mean."""

    def explode_to_months(yearly_blocks: DataFrame) -> DataFrame:
        return explode_yearly_blocks(yearly_blocks, "median_value").withColumn(
            "descending", -F.col("value")
        )

    blocks = _group_by_zip_year(panel)
    parallelism = panel.sparkSession.sparkContext.defaultParallelism
    regular, skewed = split_oversized_groups(blocks, _CITY_YEAR_KEYS)
    aggregates = {"zips": F.count("*"), "mean": F.avg("value")}
    # Size partitions for the sort: each block is shuffled as one row but explodes into twelve.
    repartitioned = regular.repartition(
        max(parallelism, estimate_num_tasks(panel, blocks.rows * MONTHS_PER_YEAR)),
        *_CITY_YEAR_KEYS,
    )
    ranked = rank_ordinary(
        explode_to_months(repartitioned), _CITY_MONTH_KEYS, ["descending"], **aggregates
    )
    if skewed is not None:
        ranked_skewed = rank_crowded(
            explode_to_months(skewed), _CITY_MONTH_KEYS, ["descending"], **aggregates
        )
        ranked = ranked.unionByName(ranked_skewed)
    return ranked.select(
        "state",
        "city",
        month_start("month").alias("month_of"),
        "zip",
        F.col("value").alias("median_value"),
        "zips",
        F.col("rank").alias("value_rank"),
        F.try_divide("value", "mean").alias("ratio_to_mean"),
    )


def aggregate_by_area(wide: DataFrame) -> DataFrame:
    """Compute monthly means of the wide table's regions by county, metro area, state and country."""
    geo_cols = ["state", "metro", "countyname"]
    region_keys = ["regionid", *geo_cols]
    require_columns(wide.columns, region_keys, "the wide table")
    observations = unpivot_months(wide, region_keys).filter(is_finite("median_value"))
    grouping_sets = {
        "county": ["block", "state", "countyname"],
        "metro": ["block", "metro"],
        "state": ["block", "state"],
        "country": ["block"],
    }
    values = (
        F.get("median_value", month_index) for month_index in range(MONTHS_PER_YEAR)
    )
    monthly_stats = (
        F.struct(F.count(value).alias("regions"), F.avg(value).alias("mean_value"))
        for value in values
    )
    region_blocks = build_period_blocks(observations, region_keys, ["median_value"])
    area_blocks = aggregate_levels(
        region_blocks,
        "geo_level",
        grouping_sets,
        F.array(*monthly_stats).alias("months"),
    )
    return (
        explode_yearly_blocks(area_blocks, "months")
        .select(
            "geo_level", *geo_cols, month_start("month").alias("month_of"), "value.*"
        )
        .filter(F.col("regions") > 0)
    )
