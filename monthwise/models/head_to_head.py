"""Pairwise comparison of trials, restricted to the months that both forecast.

Each zip's errors form a trials-by-months matrix. Matrix products give the sums for all trial pairs
at once, and tasks pre-aggregate these to avoid materialising a row per zip and pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.metrics import pooled_mean
from monthwise.models.batches import (
    Batches,
    Columns,
    lists_to_matrix,
    list_lengths,
    map_batches,
)
from monthwise.operators.accuracy import compute_series_errors, with_actuals
from monthwise.settings import TIMELINE, Timeline

_PAIR_STATS_SCHEMA = (
    "trial_a bigint, trial_b bigint, pairs bigint, squared_a double, squared_b double, "
    "wins_a bigint, wins_b bigint, draws bigint"
)
_MATRIX_CELLS = 2_000_000


def _compute_pair_stats(zips: pa.ListArray, margin: float) -> Iterator[Columns]:
    """Yield partial sums per trial pair. Each zip is a list of (`trial_id`, `misses`) structs."""
    entries = zips.flatten()
    trial_ids, trial_indices = np.unique(
        entries.field("trial_id").to_numpy(), return_inverse=True
    )
    if len(zips) > 1 and len(zips) * len(trial_ids) ** 2 > _MATRIX_CELLS:
        yield from _compute_pair_stats(zips[: len(zips) // 2], margin)
        yield from _compute_pair_stats(zips[len(zips) // 2 :], margin)
        return
    entry_errors = lists_to_matrix(entries.field("misses"))
    errors = np.full((len(zips), len(trial_ids), entry_errors.shape[1]), np.nan)
    errors[np.arange(len(zips)).repeat(list_lengths(zips)), trial_indices] = (
        entry_errors
    )
    valid_mask = (~np.isnan(errors)).astype(float)
    errors = np.nan_to_num(errors)
    valid_mask_t = valid_mask.transpose(0, 2, 1)
    # Element [zip, a, b] sums trial a's values over the months that are also scored for trial b.
    shared_months = valid_mask @ valid_mask_t
    abs_sums = errors @ valid_mask_t
    squared_sums = (errors**2 @ valid_mask_t).sum(axis=0)
    wins = (abs_sums.transpose(0, 2, 1) - abs_sums > margin).sum(axis=0)
    shared_zips = (shared_months > 0).sum(axis=0)
    a, b = np.nonzero(np.triu(shared_zips, 1))
    yield {
        "trial_a": trial_ids[a],
        "trial_b": trial_ids[b],
        "pairs": shared_months.sum(axis=0)[a, b].astype(np.int64),
        "squared_a": squared_sums[a, b],
        "squared_b": squared_sums[b, a],
        "wins_a": wins[a, b],
        "wins_b": wins[b, a],
        "draws": (shared_zips - wins - wins.T)[a, b],
    }


def compare_trials(
    forecasts: DataFrame,
    panel: DataFrame,
    margin: float = 0.001,
    timeline: Timeline = TIMELINE,
) -> DataFrame:
    """For each trial pair, compute both RMSEs on shared months and the number of zips each wins.

    A trial wins a zip if its total absolute error there is lower by more than `margin`.
    """

    def compute_partition_stats(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield from _compute_pair_stats(batch["trials"], margin)

    errors = compute_series_errors(with_actuals(forecasts, panel, timeline))
    # Forecasts are already deduplicated, so each list has at most one entry per trial.
    errors_by_zip = errors.groupBy("zip").agg(
        F.collect_list(F.struct("trial_id", "misses")).alias("trials")
    )
    return (
        map_batches(
            errors_by_zip.select("trials"), compute_partition_stats, _PAIR_STATS_SCHEMA
        )
        .groupBy("trial_a", "trial_b")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sqrt(pooled_mean("squared_a", "pairs")).alias("rmse_a"),
            F.sqrt(pooled_mean("squared_b", "pairs")).alias("rmse_b"),
            *(F.sum(name).alias(name) for name in ("wins_a", "wins_b", "draws")),
        )
    )
