"""Deduplicate, validate, rank and ensemble the forecasts of hyperparameter search trials."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import (
    add_once,
    explode_positions,
    join_large,
    get_latest_per_key,
    top_n_per_group,
)
from monthwise.functions.arrays import array_head
from monthwise.functions.columns import is_true
from monthwise.functions.numbers import is_finite
from monthwise.operators.predictions import forecast_date
from monthwise.operators.series import get_series_labels, collect_month_values
from monthwise.settings import COMPLETED, QUANTILES, TIMELINE, Timeline


def get_latest_forecasts(
    forecasts: DataFrame,
    quantiles: Iterable[str] = ("p50",),
    timeline: Timeline = TIMELINE,
) -> DataFrame:
    """Return the latest forecast per trial and zip, with `quantiles` truncated to the horizon."""
    quantile_cols = (
        array_head(name, timeline.horizon).alias(name) for name in quantiles
    )
    truncated = forecasts.filter(F.isnotnull("zip")).select(
        "trial_id", "zip", "forecast_id", *quantile_cols
    )
    return get_latest_per_key(truncated, ["zip", "trial_id"], ["forecast_id"]).drop(
        "forecast_id"
    )


def quantile_months(forecasts: DataFrame, *keep: str) -> DataFrame:
    """Explode forecasts into one row per `position`, with the `keep` columns and each quantile."""
    exploded = explode_positions(forecasts, F.arrays_zip(*QUANTILES))
    return exploded.select(*keep, "position", "value.*")


def build_ensemble(
    forecasts: DataFrame, trials: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Average the completed trials per zip and month, after sorting each trial's three quantiles."""
    completed = forecasts.join(
        trials.filter(F.col("status") == COMPLETED), "trial_id", "left_semi"
    )
    median = F.greatest(F.least("p10", "p50"), F.least(F.greatest("p10", "p50"), "p90"))
    return (
        get_latest_forecasts(completed, QUANTILES, timeline)
        # Repartition while there is one row per zip and trial, so the monthly groupBy needs no shuffle.
        .repartition("zip")
        .transform(quantile_months, "zip")
        .filter(is_finite("p10") & is_finite("p50") & is_finite("p90"))
        .groupBy("zip", forecast_date(timeline).alias("month_of"))
        .agg(
            F.count("*").cast("int").alias("members"),
            F.avg(F.least(*QUANTILES)).alias("p10"),
            F.avg(median).alias("p50"),
            F.avg(F.greatest(*QUANTILES)).alias("p90"),
            F.min(median).alias("lowest_p50"),
            F.max(median).alias("highest_p50"),
        )
    )


def find_top_growth(
    forecasts: DataFrame,
    panel: DataFrame,
    count: int = 10,
    timeline: Timeline = TIMELINE,
) -> DataFrame:
    """Return the top zips per trial and state by forecast growth from cutoff to horizon end."""
    states = get_series_labels(panel, ["state"]).filter(F.isnotnull("state"))
    base_values = join_large(
        collect_month_values(panel, [timeline.last_train], positive=True), states, "zip"
    )
    growth = (
        get_latest_forecasts(forecasts, timeline=timeline)
        .select(
            "trial_id", "zip", F.get("p50", timeline.horizon - 1).alias("predicted")
        )
        .filter(is_finite("predicted"))
        .transform(
            join_large, base_values.withColumn("base_value", F.get("target", 0)), "zip"
        )
        .withColumn("growth_factor", F.col("predicted") / F.col("base_value"))
    )
    top_zips = top_n_per_group(
        growth, ["trial_id", "state"], [F.desc("growth_factor"), "zip"], count
    )
    return top_zips.select(
        "trial_id", "state", "place", "zip", "base_value", "predicted", "growth_factor"
    )


def validate_forecasts(
    forecasts: DataFrame, trials: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Add the trial's `started_at` and a rejection `reason`, which is null for valid forecasts."""
    lengths = F.array(*map(F.array_size, QUANTILES))
    has_expected_length = F.forall(lengths, lambda length: length == timeline.horizon)
    has_crossed_quantiles = F.exists(
        F.arrays_zip(*QUANTILES),
        lambda step: (step["p10"] > step["p50"]) | (step["p50"] > step["p90"]),
    )
    reason = (
        F.when(F.isnull("zip"), "no_zip")
        .when(~is_true(F.col("status") == COMPLETED), "trial_not_completed")
        .when(~is_true(has_expected_length), "wrong_length")
        .when(~is_true(F.forall(F.concat(*QUANTILES), is_finite)), "missing_element")
        .when(has_crossed_quantiles, "crossed_quantiles")
    )
    joined = forecasts.join(
        trials.select("trial_id", "status", "started_at"), "trial_id", "left"
    )
    return add_once(joined, reason=reason).drop("status")
