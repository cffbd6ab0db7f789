"""Accuracy metrics for each trial's median forecasts.

Forecasts and actuals are joined as arrays, one row per trial and zip, before being exploded into
months. Both sides are reduced to one row per key before the join, so no zip becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import (
    add_once,
    aggregate_levels,
    join_large,
    top_n_per_group,
)
from monthwise.core.ranking import rank_within
from monthwise.core.skew import join_lookup, checkpoint_and_measure
from monthwise.functions.arrays import (
    inclusive_range,
    array_head,
    array_count_non_null,
    array_sum,
)
from monthwise.functions.columns import is_true
from monthwise.functions.metrics import mae, pooled_mean, rmse
from monthwise.functions.months import MONTHS_PER_YEAR
from monthwise.functions.numbers import finite_or_null, is_finite, to_significant_digits
from monthwise.functions.seasonal import valid_differences_in_context, seasonal_path
from monthwise.operators.baseline import with_changes, with_origin, with_shifts
from monthwise.operators.predictions import forecast_date
from monthwise.operators.series import (
    build_monthly_series,
    get_series_labels,
    collect_month_values,
)
from monthwise.operators.trials import get_latest_forecasts
from monthwise.settings import COMPLETED, TIMELINE, Timeline


def with_actuals(
    forecasts: DataFrame,
    panel: DataFrame,
    timeline: Timeline,
    quantiles: Iterable[str] = ("p50",),
) -> DataFrame:
    """Join the latest forecast per trial and zip with the `actuals` for the same months."""
    actuals = collect_month_values(panel, timeline.forecast_months).withColumnRenamed(
        "target", "actuals"
    )
    return join_large(
        get_latest_forecasts(forecasts, quantiles, timeline), actuals, "zip"
    )


def explode_forecast_pairs(df: DataFrame, forecast_col: str = "p50") -> DataFrame:
    """Explode to one row per `position` with an `actual` and a finite `predicted`, adding `error`."""
    return (
        df.select("*", F.posexplode_outer("actuals").alias("position", "actual"))
        .withColumn("predicted", F.get(forecast_col, "position"))
        .filter(F.isnotnull("actual") & is_finite("predicted"))
        .withColumn("error", F.col("predicted") - F.col("actual"))
    )


def compute_series_errors(df: DataFrame) -> DataFrame:
    """Add monthly absolute errors (`misses`) and their totals, dropping rows with no valid pairs."""
    abs_errors = F.zip_with(
        "actuals",
        "p50",
        lambda actual, predicted: F.abs(finite_or_null(predicted) - actual),
    )
    totals = {
        "pairs": array_count_non_null("misses"),
        "absolute": array_sum("misses"),
        "squared": array_sum("misses", lambda error: error * error),
    }
    has_pairs = F.array_max("misses").isNotNull()
    return add_once(df, misses=abs_errors).filter(has_pairs).withColumns(totals)


def rank_trials(
    trials: DataFrame,
    forecasts: DataFrame,
    panel: DataFrame,
    timeline: Timeline = TIMELINE,
) -> DataFrame:
    """Return every trial with its test RMSE, ranking completed trials by ascending RMSE."""
    trial_columns = [
        "trial_id",
        "status",
        "learning_rate",
        "mini_batch_size",
        "num_cells",
        "epochs",
    ]
    scores = (
        explode_forecast_pairs(with_actuals(forecasts, panel, timeline))
        .groupBy("trial_id")
        .agg(F.count("*").alias("pairs"), rmse("error").alias("rmse"))
    )
    scored_trials = trials.join(scores, "trial_id", "left").select(
        *trial_columns,
        F.zeroifnull("pairs").alias("pairs"),
        "rmse",
        to_significant_digits("rmse").alias("objective"),
        is_true((F.col("status") == COMPLETED) & F.isnotnull("rmse")).alias("competes"),
    )
    trial_rank = F.when(F.col("competes"), F.col("rank").cast("int"))
    return rank_within(
        checkpoint_and_measure(scored_trials), ["competes"], ["objective", "trial_id"]
    ).select(
        *trial_columns,
        "pairs",
        "rmse",
        trial_rank.alias("trial_rank"),
        is_true(trial_rank == 1).alias("is_best"),
    )


def compute_errors_by_step(
    forecasts: DataFrame, panel: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Compute bias, MAE, RMSE and MAPE per trial and forecast step (months ahead)."""
    relative_error = F.when(F.col("actual") > 0, F.try_divide("error", "actual"))
    return (
        explode_forecast_pairs(with_actuals(forecasts, panel, timeline))
        .groupBy("trial_id", (F.col("position") + 1).alias("step"))
        .agg(
            F.count("*").alias("pairs"),
            F.avg("error").alias("bias"),
            mae("error").alias("mae"),
            rmse("error").alias("rmse"),
            mae(relative_error).alias("mape"),
        )
    )


def compute_errors_by_geography(
    forecasts: DataFrame, panel: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Compute RMSE and MAE per trial at the city, state and country levels."""
    errors = compute_series_errors(with_actuals(forecasts, panel, timeline))
    levels = {
        "city": ["trial_id", "state", "city"],
        "state": ["trial_id", "state"],
        "country": ["trial_id"],
    }
    return aggregate_levels(
        join_large(errors, get_series_labels(panel, ["state", "city"]), "zip"),
        "geo_level",
        levels,
        F.count("*").alias("zips"),
        F.sum("pairs").alias("pairs"),
        F.sqrt(pooled_mean("squared", "pairs")).alias("rmse"),
        pooled_mean("absolute", "pairs").alias("mae"),
    ).select("trial_id", "geo_level", "state", "city", "zips", "pairs", "rmse", "mae")


def _series_with_actuals(
    panel: DataFrame, first_month: int | None, timeline: Timeline
) -> DataFrame:
    """Build series from `first_month` with year-over-year `changes`, `origin` and `actuals`."""
    steps = inclusive_range(1, timeline.horizon)
    actuals = F.transform(steps, lambda step: F.get("target", F.col("origin") + step))
    return (
        build_monthly_series(panel, first_month, timeline.last_forecast)
        .transform(with_changes, MONTHS_PER_YEAR)
        .transform(with_origin, timeline.last_train)
        .transform(add_once, actuals=actuals)
    )


def _compute_training_scales(panel: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each zip's `actuals`, MASE `scale` and `last_known` training value.

    The scale is the mean absolute year-over-year change in the training period.
    """
    origin = F.col("origin")
    series = _series_with_actuals(panel, None, timeline)
    scales = add_once(
        series.withColumn(
            "changes", valid_differences_in_context("changes", origin, origin + 1)
        ),
        scale=F.try_divide(array_sum("changes", F.abs), F.array_size("changes")),
        last_known=F.try_element_at(
            F.array_compact(array_head("target", origin + 1)), F.lit(-1)
        ),
    )
    return scales.select("zip", "actuals", "scale", "last_known")


def compute_scaled_errors(
    forecasts: DataFrame, panel: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Compute MAE, MASE and the MAE of a naive last-value forecast per trial and zip.

    MASE divides the MAE by the zip's mean absolute year-over-year change in training, making zips
    at different price levels comparable.
    """
    scales = _compute_training_scales(panel, timeline)
    return (
        explode_forecast_pairs(
            join_large(
                get_latest_forecasts(forecasts, timeline=timeline), scales, "zip"
            )
        )
        .groupBy("trial_id", "zip")
        .agg(
            F.count("*").cast("int").alias("pairs"),
            mae("error").alias("mae"),
            F.try_divide(mae("error"), F.max("scale")).alias("mase"),
            mae(F.col("last_known") - F.col("actual")).alias("naive_mae"),
        )
    )


def compute_skill_scores(
    forecasts: DataFrame, panel: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Compare each trial's errors with the seasonal baseline's on the months that both forecast.

    `skill` is the relative reduction in MAE; it is negative if the trial is worse than the baseline.
    """
    baseline_forecast = seasonal_path(
        "target", "origin", MONTHS_PER_YEAR, "drift", timeline.horizon
    )
    series = (
        _series_with_actuals(panel, timeline.first_context - MONTHS_PER_YEAR, timeline)
        .transform(with_shifts, timeline.context, drift=50)
        .select("zip", "actuals", baseline_forecast.alias("baseline"))
    )
    baseline_error = F.get("baseline", "position") - F.col("actual")
    return (
        explode_forecast_pairs(
            join_large(
                get_latest_forecasts(forecasts, timeline=timeline), series, "zip"
            )
        )
        .filter(baseline_error.isNotNull())
        .groupBy("trial_id")
        .agg(
            F.count("*").alias("pairs"),
            rmse("error").alias("rmse"),
            rmse(baseline_error).alias("baseline_rmse"),
            mae("error").alias("mae"),
            mae(baseline_error).alias("baseline_mae"),
        )
        .withColumn("skill", 1 - F.try_divide("mae", "baseline_mae"))
    )


def find_worst_series(
    forecasts: DataFrame,
    panel: DataFrame,
    count: int = 20,
    timeline: Timeline = TIMELINE,
) -> DataFrame:
    """Return each trial's top `count` zips by squared error, with the worst month of each."""
    worst_idx = F.array_position("misses", F.array_max("misses")).cast("int") - 1
    zip_errors = checkpoint_and_measure(
        compute_series_errors(with_actuals(forecasts, panel, timeline)).select(
            "trial_id",
            "zip",
            F.col("squared").alias("squared_error"),
            forecast_date(timeline, worst_idx).alias("worst_month"),
            F.get("actuals", worst_idx).alias("actual"),
            F.get("p50", worst_idx).alias("predicted"),
        )
    )
    totals = zip_errors.frame.groupBy("trial_id").agg(
        F.sum("squared_error").alias("trial_total")
    )
    worst_zips = top_n_per_group(
        zip_errors.frame, ["trial_id"], [F.desc("squared_error"), "zip"], count
    )
    return join_lookup(worst_zips, zip_errors.narrowed(totals), ["trial_id"]).select(
        "trial_id",
        "place",
        "zip",
        "squared_error",
        F.try_divide("squared_error", "trial_total").alias("error_share"),
        "worst_month",
        "actual",
        "predicted",
    )


def compute_city_means(
    forecasts: DataFrame, panel: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Compute the mean forecast and mean actual over the same zips per trial, city and month."""
    locations = get_series_labels(panel, ["state", "city"]).dropna()
    return (
        explode_forecast_pairs(
            join_large(with_actuals(forecasts, panel, timeline), locations, "zip")
        )
        .groupBy("trial_id", "state", "city", forecast_date(timeline).alias("month_of"))
        .agg(
            F.count("*").alias("zips"),
            F.avg("actual").alias("mean_actual"),
            F.avg("predicted").alias("mean_predicted"),
        )
    )
