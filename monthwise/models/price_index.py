"""State-level price index that controls for changes in the mix of zips.

Log values are fitted with zip and month fixed effects. Eliminating the zip effects leaves one
linear system per state over its months, in which every entry is a sum over zips. Spark aggregates
the entries, so the system stays small regardless of the zip count and can be solved exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.months import month_start
from monthwise.models.batches import (
    Batches,
    Columns,
    lists_to_matrix,
    rebatch_by_length,
    list_lengths,
    map_batches,
    map_groups,
)
from monthwise.operators.series import build_monthly_series
from monthwise.settings import TIMELINE, Timeline

_ENTRIES_SCHEMA = (
    "state string, early int, late int, shared double, weight double, excess double"
)
_INDEX_SCHEMA = (
    "state string, month int, zips bigint, index_value double, residual double"
)


def _system_entries(block: pa.RecordBatch) -> Columns:
    """Compute the contribution of a block of zips from one state to that state's linear system.

    For each pair of months, `shared` counts the zips observed in both and `weight` sums
    1 / observation count over them. Series are mostly contiguous, so both are delta-encoded along
    the month axes, leaving zeros except where a series starts or stops. `excess`, on the diagonal,
    sums the deviations of a month's log values from their zip means.
    """
    log_values = np.log(lists_to_matrix(block["target"]))
    zip_indices, column_indices = np.nonzero(~np.isnan(log_values))
    end_months = block["start"].to_numpy() + list_lengths(block["target"])
    months = end_months[zip_indices] - log_values.shape[1] + column_indices
    month_axis = np.union1d(months, months + 1)
    month_indices = np.searchsorted(month_axis, months)

    observed = np.zeros((len(log_values), len(month_axis)))
    observed[zip_indices, month_indices] = 1
    deltas = np.diff(observed, axis=1, prepend=0)
    shared = deltas.T @ deltas
    weight = (deltas.T / observed.sum(axis=1)) @ deltas
    deviations = (
        log_values[zip_indices, column_indices]
        - np.nanmean(log_values, axis=1)[zip_indices]
    )
    deviation_sums = np.diag(np.bincount(month_indices, deviations, len(month_axis)))

    output_mask = (shared != 0) | (weight != 0) | np.eye(len(month_axis), dtype=bool)
    early, late = entry_indices = np.nonzero(np.triu(output_mask))
    return {
        "state": pa.repeat(block["state"][0], len(early)),
        "early": month_axis[early],
        "late": month_axis[late],
        "shared": shared[entry_indices],
        "weight": weight[entry_indices],
        "excess": deviation_sums[entry_indices],
    }


def _entries_by_state(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        state_codes = batch["state"].dictionary_encode().indices.to_numpy()
        order = np.argsort(state_codes, kind="stable")
        indices_by_state = np.split(
            order, np.flatnonzero(np.diff(state_codes[order])) + 1
        )
        yield from map(
            _system_entries, rebatch_by_length(map(batch.take, indices_by_state))
        )


def _find_reachable_months(start_mask: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return a mask of the months reachable from `start_mask` through the adjacency matrix."""
    reachable = start_mask
    while (expanded := adjacency[reachable].any(axis=0)).sum() > reachable.sum():
        reachable = expanded
    return reachable


def _solve_state_index(entries: pa.RecordBatch, base: int) -> Columns:
    """Solve for the months connected to the base month, whose effect is fixed at zero."""
    early = entries["early"].to_numpy()
    late = entries["late"].to_numpy()
    month_axis = np.unique(early)
    entry_indices = np.searchsorted(month_axis, early), np.searchsorted(
        month_axis, late
    )

    def build_symmetric_matrix(name: str) -> np.ndarray:
        matrix = np.zeros((len(month_axis), len(month_axis)))
        matrix[entry_indices] = matrix.T[entry_indices] = entries[name].to_numpy()
        return matrix

    shared, weight = (
        build_symmetric_matrix(name).cumsum(axis=0).cumsum(axis=1)
        for name in ("shared", "weight")
    )
    zip_counts = np.diag(shared)
    is_observed = zip_counts > 0
    is_connected = _find_reachable_months(
        is_observed & (month_axis == base), shared > 0
    )
    solve_mask = is_connected & (month_axis != base)
    system = (np.diag(zip_counts) - weight)[np.ix_(solve_mask, solve_mask)]
    deviation_sums = np.diag(build_symmetric_matrix("excess"))[solve_mask]
    effects = np.where(is_connected, 0.0, np.nan)
    effects[solve_mask] = np.linalg.solve(system, deviation_sums)
    residual = np.abs(
        (system @ effects[solve_mask] - deviation_sums) / zip_counts[solve_mask]
    ).max(initial=0.0)
    return {
        "state": pa.repeat(entries["state"][0], int(is_observed.sum())),
        "month": month_axis[is_observed],
        "zips": zip_counts[is_observed].astype(np.int64),
        "index_value": pa.array(100 * np.exp(effects[is_observed]), from_pandas=True),
        "residual": np.full(is_observed.sum(), residual),
    }


def compute_state_index(panel: DataFrame, timeline: Timeline = TIMELINE) -> DataFrame:
    """Compute the index per state and observed month, with a base value of 100 at the cut-off.

    The index is null if no chain of overlapping zips connects the month to the cut-off. `residual`
    is the magnitude of the state's largest monthly mean error, zero at the least-squares solution.
    """
    series = (
        build_monthly_series(panel, positive=True, labels=["state"])
        .dropna()
        .drop("zip")
    )
    entries = (
        map_batches(series, _entries_by_state, _ENTRIES_SCHEMA)
        .groupBy("state", "early", "late")
        .agg(*(F.sum(name).alias(name) for name in ("shared", "weight", "excess")))
    )
    # Group size is bounded: at most one row per pair of months, regardless of the zip count.
    state_index = map_groups(
        entries,
        ["state"],
        partial(_solve_state_index, base=timeline.last_train),
        _INDEX_SCHEMA,
    )
    month_of = month_start("month").alias("month_of")
    return state_index.select("state", month_of, "zips", "index_value", "residual")
