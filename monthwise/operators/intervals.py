"""Quantile forecast evaluation and prediction interval calibration for each trial."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.ranking import exact_quantile
from monthwise.core.skew import join_lookup, checkpoint_and_measure
from monthwise.functions.metrics import pooled_mean, fraction_true
from monthwise.functions.months import MONTHS_PER_YEAR
from monthwise.functions.numbers import is_finite
from monthwise.operators.accuracy import explode_forecast_pairs, with_actuals
from monthwise.settings import QUANTILES, TIMELINE, Timeline


def compute_quantile_scores(
    forecasts: DataFrame, panel: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Compute the weighted pinball loss and empirical coverage per trial and quantile."""
    quantile_structs = (
        F.struct(
            F.lit(name).alias("quantile_name"),
            F.lit(percent / 100).alias("level"),
            F.col(name).alias("listed"),
        )
        for name, percent in QUANTILES.items()
    )
    quantile_forecasts = with_actuals(forecasts, panel, timeline, QUANTILES).select(
        "trial_id", "actuals", F.inline(F.array(*quantile_structs))
    )
    level, error = F.col("level"), F.col("error")
    pinball_loss = F.greatest(-level * error, (1 - level) * error)
    return (
        explode_forecast_pairs(quantile_forecasts, "listed")
        .groupBy("trial_id", "quantile_name")
        .agg(
            F.count("*").alias("pairs"),
            (2 * pooled_mean(pinball_loss, F.abs("actual"))).alias("weighted_loss"),
            fraction_true(error >= 0).alias("coverage"),
        )
    )


def _compute_conformity_scores(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Compute the conformity `score` and `covered` flag per observed month with a valid interval.

    The score is the smallest factor by which the interval must be scaled about its midpoint to
    cover the actual value.
    """
    actual = F.col("actual")
    lower = F.col("predicted")
    upper = F.get("p90", "position")
    return (
        explode_forecast_pairs(forecasts_with_actuals, "p10")
        .filter(is_finite(upper) & (lower < upper))
        .select(
            "trial_id",
            "position",
            F.try_divide(F.abs(2 * actual - (lower + upper)), upper - lower).alias(
                "score"
            ),
            actual.between(lower, upper).alias("covered"),
        )
    )


def calibrate_intervals(
    forecasts: DataFrame,
    panel: DataFrame,
    coverage_percent: int = 80,
    fit_months: int = MONTHS_PER_YEAR,
    timeline: Timeline = TIMELINE,
) -> DataFrame:
    """Calibrate each trial's p10 to p90 interval using split conformal prediction.

    `stretch` is the scale factor that achieves the target coverage on the first `fit_months`
    months. The remaining months are held out to measure coverage before and after calibration.
    """
    is_calibration = F.col("position") < fit_months
    score = F.col("score")
    scores = checkpoint_and_measure(
        _compute_conformity_scores(
            with_actuals(forecasts, panel, timeline, ["p10", "p90"])
        )
    )
    calibration_scores = scores.narrowed(
        scores.frame.filter(is_calibration).select("trial_id", score)
    )
    scale_factors = checkpoint_and_measure(
        exact_quantile(calibration_scores, ["trial_id"], "score", coverage_percent)
    )
    return (
        join_lookup(scores.frame, scale_factors, ["trial_id"], "inner")
        .groupBy("trial_id")
        .agg(
            F.count_if(is_calibration).alias("fit_cases"),
            F.max("quantile").alias("stretch"),
            F.count_if(~is_calibration).alias("test_cases"),
            fraction_true(F.when(~is_calibration, F.col("covered"))).alias(
                "coverage_before"
            ),
            fraction_true(F.when(~is_calibration, score <= F.col("quantile"))).alias(
                "coverage_after"
            ),
        )
    )
