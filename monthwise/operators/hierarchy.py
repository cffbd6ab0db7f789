"""Hierarchical forecast reconciliation across zips, cities, states and the country.

Each node's base forecast is the seasonal baseline of its own series. Reconciliation minimizes the
squared deviation from the base forecasts, weighted by each node's zip count, subject to each
area's forecast being the mean of its zips' forecasts.

With these weights the normal equations are a sum of nested averaging projections, so no solver is
needed. The bottom-up pass computes each node's `pull`: its base forecast plus the weighted mean
`pull` of its children. The top-down pass adds `(pull - parent's mean_pull) / height` to the
parent's reconciled forecast, where `height` is the node's height in the hierarchy (1 for zips).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import checkpoint
from monthwise.core.frames import aggregate_levels, join_large, union_all
from monthwise.core.skew import join_lookup, checkpoint_and_measure
from monthwise.functions.arrays import inclusive_range, array_count_non_null
from monthwise.functions.months import MONTHS_PER_YEAR
from monthwise.functions.seasonal import seasonal_path
from monthwise.operators import baseline
from monthwise.operators.series import (
    build_dense_series,
    build_monthly_series,
    observed_elements,
)
from monthwise.settings import TIMELINE, Timeline

# Grouping keys per level, from the bottom up. `root` is a constant that gives the top level a key.
_LEVEL_KEYS = {
    "zip": ["root", "state", "city", "zip"],
    "city": ["root", "state", "city"],
    "state": ["root", "state"],
    "country": ["root"],
}
_AREA_LEVELS = list(_LEVEL_KEYS)[1:]


def _get_eligible_series(panel: DataFrame, timeline: Timeline) -> DataFrame:
    """Return series for zips with a state, a city and values for the last 13 training months."""
    first_month = timeline.first_context - MONTHS_PER_YEAR
    last_month = timeline.last_train
    series = build_monthly_series(
        panel, first_month, last_month, labels=["state", "city"]
    ).dropna()
    ends_at_cutoff = F.col("start") + F.array_size("target") - 1 == last_month
    is_complete = (
        array_count_non_null(
            F.slice("target", -MONTHS_PER_YEAR - 1, MONTHS_PER_YEAR + 1)
        )
        == MONTHS_PER_YEAR + 1
    )
    return series.filter(ends_at_cutoff & is_complete).withColumn("root", F.lit(0))


def _aggregate_by_area(zip_series: DataFrame) -> DataFrame:
    """Build a series of monthly means for every city, every state and the country."""
    city_totals = (
        observed_elements(zip_series)
        .groupBy(
            *_LEVEL_KEYS["city"], (F.col("start") + F.col("position")).alias("month")
        )
        .agg(F.sum("value").alias("total"), F.count("*").alias("zips"))
    )
    grouping_sets = {level: [*_LEVEL_KEYS[level], "month"] for level in _AREA_LEVELS}
    mean = (F.sum("total") / F.sum("zips")).alias("target")
    area_means = aggregate_levels(city_totals, "level", grouping_sets, mean)
    return build_dense_series(area_means, ["level", *_LEVEL_KEYS["city"]], ["target"])


def _compute_base_forecasts(
    series: DataFrame, timeline: Timeline, *key_cols: str
) -> DataFrame:
    """Compute the `base` forecast for the first year only, since later years repeat it."""
    return (
        baseline.with_changes(series, MONTHS_PER_YEAR)
        .transform(baseline.with_origin, timeline.last_train)
        .transform(baseline.with_shifts, timeline.context, drift=50)
        .select(
            *key_cols,
            seasonal_path(
                "target", "origin", MONTHS_PER_YEAR, "drift", MONTHS_PER_YEAR
            ).alias("base"),
        )
    )


def _build_parent_nodes(
    children: DataFrame, base_forecasts: DataFrame, level: str
) -> DataFrame:
    weighted_means = (
        F.sum(F.col("zips") * F.get("pull", i)) / F.sum("zips")
        for i in range(MONTHS_PER_YEAR)
    )
    child_aggregates = children.groupBy(*_LEVEL_KEYS[level]).agg(
        F.sum("zips").alias("zips"), F.array(*weighted_means).alias("mean_pull")
    )
    level_forecasts = base_forecasts.filter(F.col("level") == level).select(
        *_LEVEL_KEYS[level], "base"
    )
    cumulative_base = F.zip_with("base", "mean_pull", lambda base, mean: base + mean)
    return checkpoint(
        join_large(child_aggregates, level_forecasts, _LEVEL_KEYS[level]).withColumn(
            "pull", cumulative_base
        )
    )


def _reconciliation_adjustment(height: int) -> Column:
    def reconcile_month(i: Column) -> Column:
        return F.get("parent", i) + (F.get("pull", i) - F.get("siblings", i)) / height

    return F.transform(inclusive_range(0, MONTHS_PER_YEAR - 1), reconcile_month)


def reconcile(panel: DataFrame, timeline: Timeline = TIMELINE) -> DataFrame:
    """Return the zip count and the `base` and `reconciled` forecasts per node and month."""
    zip_series = checkpoint(_get_eligible_series(panel, timeline))
    area_forecasts = checkpoint(
        _compute_base_forecasts(
            _aggregate_by_area(zip_series), timeline, "level", *_LEVEL_KEYS["city"]
        )
    )
    leaf_cols = {"zips": F.lit(1).cast("bigint"), "pull": F.col("base")}
    nodes = {
        "zip": checkpoint(
            _compute_base_forecasts(zip_series, timeline, *_LEVEL_KEYS["zip"])
        ).withColumns(leaf_cols)
    }
    for child_level, level in zip(_LEVEL_KEYS, _AREA_LEVELS):
        nodes[level] = _build_parent_nodes(nodes[child_level], area_forecasts, level)

    root_forecast = F.transform("pull", lambda x: x / len(_LEVEL_KEYS))
    nodes["country"] = nodes["country"].withColumn("reconciled", root_forecast)
    for height, (level, parent_level) in reversed(
        list(enumerate(zip(_LEVEL_KEYS, _AREA_LEVELS), 1))
    ):
        parent_cols = F.col("reconciled").alias("parent"), F.col("mean_pull").alias(
            "siblings"
        )
        parents = checkpoint_and_measure(
            nodes[parent_level].select(*_LEVEL_KEYS[parent_level], *parent_cols)
        )
        joined = join_lookup(nodes[level], parents, _LEVEL_KEYS[parent_level])
        nodes[level] = joined.withColumn(
            "reconciled", _reconciliation_adjustment(height)
        )

    all_nodes = union_all(
        df.withColumn("level", F.lit(level)) for level, df in nodes.items()
    )
    month_index = (F.col("step") - 1) % MONTHS_PER_YEAR
    forecast_cols = (
        F.get(name, month_index).alias(name) for name in ("base", "reconciled")
    )
    month_of = baseline.step_date(timeline).alias("month_of")
    return baseline.with_steps(all_nodes, timeline).select(
        "level", "state", "city", "zip", month_of, "zips", *forecast_cols
    )
