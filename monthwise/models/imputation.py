"""Impute missing months in a series from the growth of zips in the same state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.core.execution import checkpoint
from monthwise.core.frames import join_null_safe
from monthwise.core.skew import join_lookup, checkpoint_and_measure
from monthwise.functions.arrays import inclusive_range
from monthwise.functions.metrics import pooled_mean
from monthwise.functions.months import month_start
from monthwise.functions.numbers import MAX_LOG, clamp, null_if_out_of_range
from monthwise.operators.series import (
    build_dense_series,
    build_monthly_series,
    values_at_offsets,
    observed_elements,
    explode_observed_spans,
)


def _state_growth_paths(
    series: DataFrame, prior_zips: float, max_growth: float
) -> DataFrame:
    """Compute each state's cumulative log growth as `path`, beginning at `path_start`.

    The path has a value for every month observed in at least one zip nationwide.
    """
    (previous_value,) = values_at_offsets([-1])
    growth = null_if_out_of_range(F.ln(F.col("value") / previous_value), max_growth)
    state_growth = checkpoint(
        observed_elements(series)
        .groupBy("state", (F.col("start") + F.col("position")).alias("month"))
        .agg(F.sum(growth).alias("moved"), F.count(growth).alias("zips"))
    )
    national_growth = state_growth.groupBy("month").agg(
        pooled_mean("moved", "zips").alias("country")
    )
    # The collected list is small: one entry per month.
    calendar = national_growth.select(
        F.collect_list(F.struct("month", "country"))
    ).scalar()
    spine = state_growth.select("state").distinct().withColumn("calendar", calendar)
    sum_with_prior = F.zeroifnull("moved") + F.zeroifnull("country") * prior_zips
    mean_growth = F.zeroifnull(
        F.try_divide(sum_with_prior, F.zeroifnull("zips") + prior_zips)
    )
    cumulative_growth = join_null_safe(
        spine.select("state", F.inline("calendar")),
        state_growth,
        ["state", "month"],
        "left",
    ).withColumn(
        "path", F.sum(mean_growth).over(Window.partitionBy("state").orderBy("month"))
    )
    return build_dense_series(cumulative_growth, ["state"], ["path"]).withColumnRenamed(
        "start", "path_start"
    )


def impute(
    panel: DataFrame, prior_zips: float = 3.0, max_growth: float = 0.2
) -> DataFrame:
    """Return each zip's observed or imputed value for every month observed in any zip.

    A state's monthly growth is the mean over its zips, shrunk towards the national mean with a
    prior weight of `prior_zips` zips. Growth exceeding `max_growth` in magnitude is treated as a
    data error. Imputed values follow the state's path. A zip's log offset from that path is
    interpolated across gaps, and held constant before its first and after its last observation.
    """
    series = checkpoint(build_monthly_series(panel, positive=True, labels=["state"]))
    paths = checkpoint_and_measure(_state_growth_paths(series, prior_zips, max_growth))

    # Indices into `path` of the current observation, the next one, and the month to impute.
    start_idx = F.col("start") - F.col("path_start")
    current_idx = start_idx + F.col("position")
    next_idx = start_idx + F.col("next_position")
    fill_idx = F.col("at")
    first_idx = F.when(F.col("position") == 0, 0).otherwise(current_idx)
    last_idx = F.coalesce(next_idx, F.array_size("path")) - 1
    offset = F.ln("value") - F.get("path", current_idx)
    next_offset = F.ln("next_value") - F.get("path", next_idx)
    drift = F.zeroifnull(
        (next_offset - offset)
        * F.greatest(fill_idx - current_idx, F.lit(0))
        / (next_idx - current_idx)
    )
    estimate = F.exp(clamp(F.get("path", fill_idx) + offset + drift, MAX_LOG))
    observed = F.when(fill_idx == current_idx, F.col("value"))
    return (
        explode_observed_spans(join_lookup(series, paths, ["state"]))
        .withColumn("at", F.explode(inclusive_range(first_idx, last_idx)))
        .filter(F.get("path", fill_idx).isNotNull())
        .select(
            "zip",
            month_start(F.col("path_start") + fill_idx).alias("month_of"),
            observed.alias("observed"),
            F.coalesce(observed, estimate).alias("filled"),
        )
    )
