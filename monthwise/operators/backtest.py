"""Backtests of the seasonal baseline.

Each series is built once. Parameter values and cutoffs are then exploded within the same task,
so evaluating more combinations adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import create_literal_df, union_all
from monthwise.functions.arrays import array_literal
from monthwise.functions.columns import ColumnOrInt
from monthwise.functions.metrics import pooled_mean, rmse, sum_squared_errors
from monthwise.functions.months import MONTHS_PER_YEAR
from monthwise.functions.numbers import to_significant_digits
from monthwise.functions.seasonal import seasonal_base
from monthwise.operators.baseline import (
    with_changes,
    with_origin,
    with_shifts,
    with_steps,
)
from monthwise.operators.series import build_monthly_series, build_series_for_all_zips
from monthwise.settings import TIMELINE, Timeline

SEASON_LENGTHS = (1, 3, 6, 12)
CONTEXT_LENGTHS = (36, 72, 145)


def _explode_values(rows: DataFrame, name: str, values: Sequence[int]) -> DataFrame:
    return rows.withColumn(name, F.explode(array_literal(values, "int")))


def _compute_errors(
    runs: DataFrame, season: ColumnOrInt, context: ColumnOrInt, timeline: Timeline
) -> DataFrame:
    """Compute the median forecast's `error` for each run and `step`.

    A run is a series with `changes` and `origin` columns.
    """
    predicted = seasonal_base("target", "origin", season, "step") + F.col("drift")
    actual = F.get("target", F.col("origin") + F.col("step"))
    steps = with_steps(with_shifts(runs, context, drift=50), timeline)
    return steps.withColumn("error", predicted - actual)


def _error_sums() -> list[Column]:
    return [
        F.count("error").alias("pairs"),
        sum_squared_errors("error").alias("squared"),
    ]


def _pooled_scores() -> list[Column]:
    return [
        F.zeroifnull(F.sum("pairs")).alias("pairs"),
        F.sqrt(pooled_mean("squared", "pairs")).alias("rmse"),
    ]


def compute_rmse_by_series(
    panel: DataFrame, timeline: Timeline = TIMELINE, season: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Compute validation RMSE per zip (scope `series`) and pooled across zips (scope `all`)."""
    error_sums = (
        build_series_for_all_zips(
            panel, timeline.first_context - season, timeline.last_forecast
        )
        .transform(with_changes, season)
        .transform(with_origin, timeline.last_train)
        .transform(_compute_errors, season, timeline.context, timeline)
        .groupBy("zip")
        .agg(*_error_sums())
    )
    # Duplicate each row under a null zip to compute the grand total. The placeholder guarantees
    # a total row even for empty input.
    rollup_rows = error_sums.withColumn("zip", F.explode(F.array("zip", F.lit(None))))
    total_placeholder = create_literal_df(
        panel.sparkSession, [{"zip": None}], "zip string"
    )
    scores = (
        union_all([rollup_rows, total_placeholder])
        .groupBy("zip")
        .agg(*_pooled_scores())
    )
    return scores.select(
        F.nvl2("zip", F.lit("series"), F.lit("all")).alias("scope"), "*"
    )


def grid_search(
    panel: DataFrame,
    seasons: Sequence[int] = SEASON_LENGTHS,
    contexts: Sequence[int] = CONTEXT_LENGTHS,
    timeline: Timeline = TIMELINE,
) -> DataFrame:
    """Compute pooled RMSE for every combination of season and context length.

    Ties for `is_best` are broken by the shorter season, then the shorter context.
    """
    season = F.col("season")
    context = F.col("context_length")
    first_month = timeline.last_train - max(contexts) - max(seasons) + 1
    error_sums = (
        build_monthly_series(panel, first_month, timeline.last_forecast)
        .transform(with_origin, timeline.last_train)
        .transform(_explode_values, "season", seasons)
        .transform(with_changes, season)
        .transform(_explode_values, "context_length", contexts)
        .transform(_compute_errors, season, context, timeline)
        .groupBy(season, context)
        .agg(*_error_sums())
    )
    params = ({"season": m, "context_length": n} for m in seasons for n in contexts)
    grid = create_literal_df(
        panel.sparkSession, params, "season int, context_length int"
    )
    scores = (
        union_all([error_sums, grid]).groupBy(season, context).agg(*_pooled_scores())
    )
    # From here on there is only one row per parameter combination.
    sort_key = F.when(
        F.isnotnull("rmse"), F.struct(to_significant_digits("rmse"), season, context)
    )
    summary = scores.agg(
        F.collect_list(F.struct("*")).alias("scores"), F.min(sort_key).alias("best")
    )
    is_best = F.equal_null(season, "best.season") & F.equal_null(
        context, "best.context_length"
    )
    return (
        summary.select(F.inline("scores"), "best")
        .withColumn("is_best", is_best)
        .drop("best")
    )


def select_best_seasons(
    panel: DataFrame,
    seasons: Sequence[int] = SEASON_LENGTHS,
    timeline: Timeline = TIMELINE,
) -> DataFrame:
    """Select each zip's season length on the horizon before the cutoff and test it on the next."""
    season, cutoff = F.col("season"), F.col("cutoff")
    selection_error = F.when(cutoff < timeline.last_train, F.col("error"))
    test_error = F.when(cutoff == timeline.last_train, F.col("error"))
    cutoffs = [timeline.last_train - timeline.horizon, timeline.last_train]
    first_month = timeline.first_context - timeline.horizon - max(seasons)
    scores = (
        build_monthly_series(panel, first_month, timeline.last_forecast)
        .transform(_explode_values, "season", seasons)
        .transform(with_changes, season)
        .transform(_explode_values, "cutoff", cutoffs)
        .transform(with_origin, cutoff)
        .transform(_compute_errors, season, timeline.context, timeline)
        .groupBy("zip", season)
        .agg(
            rmse(selection_error).alias("selection_rmse"),
            F.count(test_error).cast("int").alias("test_pairs"),
            rmse(test_error).alias("test_rmse"),
        )
    )
    season_metrics = F.struct(season, "selection_rmse", "test_pairs", "test_rmse")
    return (
        scores.filter(F.isnotnull("selection_rmse"))
        .groupBy("zip")
        .agg(F.min_by(season_metrics, F.struct("selection_rmse", season)).alias("best"))
        .select("zip", "best.*")
    )


def backtest_rolling_origins(
    panel: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Backtest from every December and pool the errors by cutoff year and years ahead."""
    start = F.col("start")
    last_position = F.array_size("target") - 1
    years = F.sequence(
        F.floor(start / MONTHS_PER_YEAR),
        F.floor((start + last_position) / MONTHS_PER_YEAR),
    )
    years_ahead = F.ceil(F.col("step") / MONTHS_PER_YEAR).cast("int")
    return (
        build_monthly_series(panel)
        .transform(with_changes, MONTHS_PER_YEAR)
        .withColumn("cutoff_year", F.explode(years.cast("array<int>")))
        .transform(with_origin, (F.col("cutoff_year") + 1) * MONTHS_PER_YEAR - 1)
        .filter(
            (F.col("origin") >= MONTHS_PER_YEAR) & (F.col("origin") < last_position)
        )
        .transform(_compute_errors, MONTHS_PER_YEAR, timeline.context, timeline)
        .groupBy("zip", "cutoff_year", years_ahead.alias("years_ahead"))
        .agg(*_error_sums(), F.sum(F.abs("error")).alias("absolute"))
        .filter(F.col("pairs") > 0)
        .groupBy("cutoff_year", "years_ahead")
        .agg(
            F.count("*").alias("zips"),
            *_pooled_scores(),
            pooled_mean("absolute", "pairs").alias("mae"),
        )
    )
