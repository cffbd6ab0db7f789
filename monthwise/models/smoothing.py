"""Double exponential smoothing (Holt's method), with parameters fitted per series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import add_once
from monthwise.models.batches import Columns, lists_to_matrix, list_lengths, map_series
from monthwise.operators.baseline import linear_extrapolation
from monthwise.operators.series import build_monthly_series
from monthwise.settings import TIMELINE, Timeline

_FIT_SCHEMA = (
    "zip string, months int, alpha double, beta double, sse double, "
    "final_level double, final_trend double"
)
# Search grid for alpha and beta: 0 to 1 in steps of 0.1.
_WEIGHT_GRID = np.arange(11) / 10


def _fit_block(block: pa.RecordBatch) -> Columns:
    """Fit every series in a block with a vectorised grid search over alpha and beta.

    Rows must be sorted longest first, so the series that have started by any month form a prefix.
    """
    values = lists_to_matrix(block["target"])
    lengths = list_lengths(block["target"])
    alpha, beta = (
        weights.ravel()
        for weights in np.meshgrid(_WEIGHT_GRID, _WEIGHT_GRID, indexing="ij")
    )
    rows = np.arange(len(values))
    start_idx = values.shape[1] - lengths
    level = np.repeat(values[rows, start_idx + 1, None], len(alpha), axis=1)
    trend = level - values[rows, start_idx, None]
    sse = np.zeros_like(level)
    for month in range(2, values.shape[1]):
        active_rows = slice(np.searchsorted(start_idx + 2, month, side="right"))
        error = (
            values[active_rows, month, None] - level[active_rows] - trend[active_rows]
        )
        level[active_rows] += trend[active_rows] + alpha * error
        trend[active_rows] += alpha * beta * error
        sse[active_rows] += error * error
    best_idx = sse.argmin(axis=1)
    return {
        "zip": block["zip"],
        "months": lengths,
        "alpha": alpha[best_idx],
        "beta": beta[best_idx],
        "sse": sse[rows, best_idx],
        "final_level": level[rows, best_idx],
        "final_trend": trend[rows, best_idx],
    }


def smooth_series(
    panel: DataFrame, timeline: Timeline = TIMELINE, min_months: int = 12
) -> DataFrame:
    """Fit each zip's contiguous observations ending at the cut-off and extrapolate the final trend."""
    run_starts = F.transform(
        "target", lambda value, index: F.when(value.isNull(), index + 1).otherwise(0)
    )
    runs = (
        build_monthly_series(panel, timeline.first_context, timeline.last_train)
        .filter(F.col("start") + F.array_size("target") == timeline.first_forecast)
        .transform(
            add_once,
            run=F.slice("target", F.array_max(run_starts) + 1, timeline.context),
        )
        .filter(F.array_size("run") >= max(min_months, 2))
        .select("zip", F.col("run").alias("target"))
    )
    forecast = linear_extrapolation("final_level", "final_trend", timeline)
    return map_series(runs, _fit_block, _FIT_SCHEMA).withColumn("forecast", forecast)
