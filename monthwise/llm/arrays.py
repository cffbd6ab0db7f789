"""NumPy helpers for ragged arrays: many short lists concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence, Sized

import numpy as np
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def list_sizes(lists: Sequence[Sized]) -> np.ndarray:
    """Return the length of each list."""
    return np.fromiter(map(len, lists), np.int64, len(lists))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def find_runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_start)
    return starts, np.append(starts[1:], len(is_start))[: len(starts)] - starts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def count_by_value(
    values: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, with their counts or summed weights."""
    if weights is None:
        sorted_values = np.sort(values)
        starts, counts = find_runs(run_start_mask(sorted_values))
        return sorted_values[starts], counts
    order = np.argsort(values)
    starts = np.flatnonzero(run_start_mask(values[order]))
    return values[order[starts]], np.add.reduceat(weights[order], starts)


def find_in_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if not found."""
    if not len(sorted_values):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def batch_slices(weights: np.ndarray, capacity: int) -> Iterator[slice]:
    """Yield consecutive slices weighing at most `capacity`. Oversized items get their own slice."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + capacity, "right") - 1
        )
        yield slice(start, int(stop))
        start = int(stop)


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans per group. Positions must fit in 31 bits."""
    order = np.lexsort((starts, group_ids))
    group_ids = group_ids[order]
    starts = starts[order]
    ends = ends[order]
    group_offsets = np.cumsum(run_start_mask(group_ids)) << 32
    is_start = np.ones(len(order), bool)
    is_start[1:] = (starts + group_offsets)[1:] > np.maximum.accumulate(
        ends + group_offsets
    )[:-1]
    run_starts = np.flatnonzero(is_start)
    return (
        group_ids[run_starts],
        starts[run_starts],
        np.maximum.reduceat(ends, run_starts),
    )


def compress_records(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress records. Shuffling helps small and similar numbers compress."""
    planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    return zstandard.compress(planes.tobytes(), 1)


def decompress_records(compressed: bytes, dtype: np.dtype) -> np.ndarray:
    """Restore records from the output of `compress_records`."""
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return planes.T.copy().reshape(-1).view(dtype)
