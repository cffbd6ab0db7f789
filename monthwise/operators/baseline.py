"""Baseline forecasts that need no training: seasonal naive, linear trend and pooled growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.ranking import exact_quantile
from monthwise.core.skew import join_lookup, checkpoint_and_measure
from monthwise.functions.arrays import (
    inclusive_range,
    array_length,
    array_count_non_null,
    sorted_quantile,
)
from monthwise.functions.columns import ColumnOrInt
from monthwise.functions.months import (
    MONTHS_PER_YEAR,
    format_month,
    month_label,
    month_or_null,
    month_start,
)
from monthwise.functions.numbers import finite_or_null
from monthwise.functions.seasonal import (
    valid_differences_in_context,
    seasonal_base,
    seasonal_differences,
    seasonal_path,
)
from monthwise.operators.series import (
    build_monthly_series,
    get_observations,
    build_series_for_all_zips,
)
from monthwise.settings import QUANTILES, TIMELINE, Timeline


def with_changes(series: DataFrame, season: ColumnOrInt) -> DataFrame:
    """Add `changes`, the seasonal differences of the entire `target` array."""
    return series.withColumn("changes", seasonal_differences("target", season))


def with_origin(series: DataFrame, cutoff: ColumnOrInt) -> DataFrame:
    """Add `origin`, the index of the cutoff month in the series."""
    return series.withColumn("origin", cutoff - F.col("start"))


def with_shifts(series: DataFrame, context: ColumnOrInt, **percents: int) -> DataFrame:
    """Add named quantiles of `changes` over the `context` months ending at `origin`."""
    quantiles = {
        name: sorted_quantile("recent", percent) for name, percent in percents.items()
    }
    sorted_diffs = F.sort_array(
        valid_differences_in_context("changes", "origin", context)
    )
    return (
        series.withColumn("recent", sorted_diffs).withColumns(quantiles).drop("recent")
    )


def with_steps(series: DataFrame, timeline: Timeline) -> DataFrame:
    """Explode each row into one row per `step` of the forecast horizon, starting at 1."""
    return series.withColumn("step", F.explode(inclusive_range(1, timeline.horizon)))


def step_date(timeline: Timeline) -> Column:
    """Return the first day of the month `step` months after the cutoff."""
    return month_start(F.col("step") + timeline.last_train)


def seasonal_forecast(
    panel: DataFrame, timeline: Timeline = TIMELINE, season: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Forecast baseline quantiles for every zip and month, null where history is insufficient."""
    base = seasonal_base("target", "origin", season, "step")
    return (
        build_series_for_all_zips(
            panel, timeline.first_context - season, timeline.last_train
        )
        .transform(with_changes, season)
        .transform(with_origin, timeline.last_train)
        .transform(with_shifts, timeline.context, **QUANTILES)
        .transform(with_steps, timeline)
        .select(
            "zip",
            step_date(timeline).alias("month_of"),
            *((base + F.col(name)).alias(name) for name in QUANTILES),
        )
    )


def score_records(
    records: DataFrame, timeline: Timeline = TIMELINE, season: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Forecast baseline quantile arrays from the end of each record, without a shuffle."""
    quantile_forecasts = (
        seasonal_path("target", "origin", season, name, timeline.horizon).alias(name)
        for name in QUANTILES
    )
    return (
        records.select(
            "record_id",
            "zip",
            month_label(month_or_null("start_month") + array_length("target")).alias(
                "forecast_start"
            ),
            (array_length("target") - 1).alias("origin"),
            F.transform("target", finite_or_null).alias("target"),
        )
        .transform(with_changes, season)
        .transform(with_shifts, timeline.context, **QUANTILES)
        .select("record_id", "zip", "forecast_start", *quantile_forecasts)
    )


def linear_extrapolation(level: str, slope: str, timeline: Timeline) -> Column:
    """Return an array of `level + slope * step` for each step of the horizon."""
    steps = inclusive_range(1, timeline.horizon)
    return F.transform(steps, lambda step: F.col(level) + F.col(slope) * step)


def trend_forecast(panel: DataFrame, timeline: Timeline = TIMELINE) -> DataFrame:
    """Fit a least-squares trend per zip on the context window and extrapolate over the horizon."""
    months_since_cutoff = F.col("month") - timeline.last_train
    return (
        get_observations(panel, timeline.first_context, timeline.last_train)
        .groupBy("zip")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.regr_slope("value", months_since_cutoff).alias("slope"),
            F.regr_intercept("value", months_since_cutoff).alias("intercept"),
        )
        .filter(F.col("months") >= 2)
        .withColumn("forecast", linear_extrapolation("intercept", "slope", timeline))
    )


def _compute_last_year_growth(panel: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each zip's `state`, `is_long` flag, year-over-year growth `factor` and last value."""
    train_rows = panel.filter(F.col("year_month") <= format_month(timeline.last_train))
    origin = timeline.last_train - F.col("start")
    return build_monthly_series(train_rows, positive=True, labels=["state"]).select(
        "zip",
        "state",
        (array_count_non_null("target") >= timeline.context).alias("is_long"),
        (F.get("target", origin) / F.get("target", origin - MONTHS_PER_YEAR)).alias(
            "factor"
        ),
        F.element_at("target", -1).alias("last_value"),
        (origin + 1 - F.array_size("target")).alias("age"),
    )


def pooled_growth_forecast(
    panel: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Forecast zips without a full context window using the latest annual growth of longer series.

    Uses the state's median growth, falling back to the national median and then to no growth.
    """
    zip_growth = checkpoint_and_measure(_compute_last_year_growth(panel, timeline))
    long_series = zip_growth.narrowed(
        zip_growth.frame.filter(F.col("is_long") & F.isnotnull("factor"))
    )
    state_medians = exact_quantile(long_series, ["state"], "factor", 50).filter(
        F.isnotnull("state")
    )
    country_median = (
        exact_quantile(long_series, ["is_long"], "factor", 50)
        .select("quantile")
        .scalar()
    )
    basis = F.when(F.isnotnull("quantile"), "state").when(
        F.isnotnull("country"), "country"
    )
    growth_factor = F.coalesce("quantile", "country", F.lit(1.0))
    years_elapsed = (F.col("age") + F.col("step")) / MONTHS_PER_YEAR
    return (
        join_lookup(
            zip_growth.frame.filter(~F.col("is_long")),
            long_series.narrowed(state_medians),
            ["state"],
        )
        .withColumn("country", country_median)
        .transform(with_steps, timeline)
        .select(
            "zip",
            step_date(timeline).alias("month_of"),
            basis.otherwise("flat").alias("basis"),
            growth_factor.alias("yearly_factor"),
            (F.col("last_value") * F.pow(growth_factor, years_elapsed)).alias(
                "predicted"
            ),
        )
    )
