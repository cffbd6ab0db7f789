"""Autocorrelation of month-over-month changes for each series."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import explode_positions
from monthwise.models.batches import (
    Columns,
    matrix_to_lists,
    lists_to_matrix,
    map_series,
)
from monthwise.operators.series import build_monthly_series
from monthwise.settings import TIMELINE, Timeline

MIN_PAIRS = 3


def _centre_pairs(
    values: np.ndarray, pair_mask: np.ndarray, n_pairs: np.ndarray
) -> np.ndarray:
    """Mean-centre each row's values where `pair_mask` is 1, and set the rest to 0.

    Subtracting one of the row's values first makes a constant row exactly zero.
    """
    reference = values[np.arange(len(values)), pair_mask.argmax(axis=1), None]
    centred = (values - reference) * pair_mask
    centred -= (centred.sum(axis=1) / np.maximum(n_pairs, 1))[:, None]
    centred *= pair_mask
    return centred


def _correlate(
    current: np.ndarray, lagged: np.ndarray, pair_mask: np.ndarray
) -> np.ndarray:
    """Compute the row-wise Pearson correlation over the cells where `pair_mask` is 1.

    Rows with fewer than `MIN_PAIRS` pairs or zero variance get NaN.
    """
    n_pairs = pair_mask.sum(axis=1)
    a = _centre_pairs(current, pair_mask, n_pairs)
    b = _centre_pairs(lagged, pair_mask, n_pairs)
    denominator = np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(
        np.einsum("ij,ij->i", b, b)
    )
    denominator[(n_pairs < MIN_PAIRS) | (denominator == 0)] = np.nan
    return np.clip(np.einsum("ij,ij->i", a, b) / denominator, -1, 1)


def _correlate_block(block: pa.RecordBatch, lags: int) -> Columns:
    changes = np.diff(lists_to_matrix(block["target"]), axis=1)
    has_change = ~np.isnan(changes).all(axis=1)
    valid_mask = (~np.isnan(changes[has_change])).astype(float)
    changes = np.nan_to_num(changes[has_change])
    n_pairs = np.zeros((len(changes), lags), np.int32)
    correlations = np.full((len(changes), lags), np.nan)
    for lag in range(1, min(lags + 1, changes.shape[1])):
        pair_mask = valid_mask[:, lag:] * valid_mask[:, :-lag]
        n_pairs[:, lag - 1] = pair_mask.sum(axis=1)
        correlations[:, lag - 1] = _correlate(
            changes[:, lag:], changes[:, :-lag], pair_mask
        )
    return {
        "zip": block["zip"].filter(has_change),
        "pairs": matrix_to_lists(n_pairs),
        "correlations": matrix_to_lists(correlations),
    }


def change_autocorrelation(
    panel: DataFrame, timeline: Timeline = TIMELINE, lags: int = 36
) -> DataFrame:
    """Compute the autocorrelation of monthly changes per zip and lag over the training period."""
    correlations_df = map_series(
        build_monthly_series(panel, last=timeline.last_train),
        partial(_correlate_block, lags=lags),
        "zip string, pairs array<int>, correlations array<double>",
    )
    return explode_positions(
        correlations_df, "correlations", value="correlation"
    ).select(
        "zip",
        (F.col("position") + 1).alias("lag_months"),
        F.get("pairs", "position").alias("pairs"),
        "correlation",
    )
