"""Utilities for running NumPy kernels over Arrow batches of time series."""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import monthwise

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(monthwise)

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

# Maximum list elements per block, including padding. Keeps a block's matrices in the CPU cache.
BLOCK_CELLS = 50_000
# Maximum number of partial sums merged at one node of a tree aggregation.
FAN_IN = 32


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def elements_at(lists: pa.ListArray, positions: np.ndarray) -> np.ndarray:
    """Gather each list's elements at the matching row of `positions`, with NaN where missing."""
    lengths = list_lengths(lists)
    flat = np.append(lists.flatten().to_numpy(zero_copy_only=False), np.nan)
    in_bounds = (positions >= 0) & (positions < lengths[:, None])
    return flat[
        np.where(in_bounds, (np.cumsum(lengths) - lengths)[:, None] + positions, -1)
    ]


def lists_to_matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Return a matrix of each list's last `width` elements (default all), left-padded with NaN."""
    lengths = list_lengths(lists)
    return elements_at(
        lists, lengths[:, None] + np.arange(-(width or lengths.max(initial=1)), 0)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to Arrow lists, replacing NaN with null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def rebatch_by_length(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split each batch into blocks by descending `target` length to limit padding."""
    for batch in batches:
        lengths = list_lengths(batch["target"])
        order = np.argsort(-lengths, kind="stable")
        offset = 0
        while offset < len(order):
            num_rows = max(1, BLOCK_CELLS // max(1, lengths[order[offset]]))
            yield batch.take(order[offset : offset + num_rows])
            offset += num_rows


def _arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_batches(
    df: DataFrame,
    kernel: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply a kernel to each partition's batches, emitting a batch per column mapping it yields."""
    arrow_schema = _arrow_schema(schema)

    def apply_kernel(batches: Batches) -> Batches:
        for columns in kernel(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def map_series(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply a kernel to each block of series with similar `target` lengths."""
    return map_batches(
        df, lambda batches: map(kernel, rebatch_by_length(batches)), schema
    )


def map_groups(
    df: DataFrame,
    key: list[str],
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply a kernel to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _arrow_schema(schema)

    def apply_kernel(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        return pa.Table.from_pydict(dict(kernel(batch)), schema=arrow_schema)

    return df.groupBy(*key).applyInArrow(apply_kernel, schema)


def coalesce_shards(df: DataFrame) -> DataFrame:
    """Store the partition ID in `shard`, then coalesce to a few tasks per core.

    Total task output then scales with cluster size rather than shard count. Fewer tasks per core
    are used if uneven task sizes could give a core more than its share of shards.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_shards = df.rdd.getNumPartitions()
    shards_per_core = math.ceil(num_shards / num_cores)
    tasks_per_core = max(
        n for n in range(1, max(2, FAN_IN // num_cores) + 1) if shards_per_core % n == 0
    )
    return df.withColumn("shard", F.spark_partition_id()).coalesce(
        num_cores * tasks_per_core
    )


def iter_shards(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the ID and rows of each shard that `coalesce_shards` assigned to a task."""

    def split_by_shard() -> Batches:
        for batch in batches:
            boundaries = np.flatnonzero(
                np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
            )
            yield from (
                batch[start:stop] for start, stop in itertools.pairwise(boundaries)
            )

    for shard_id, chunks in itertools.groupby(
        split_by_shard(), lambda chunk: chunk["shard"][0].as_py()
    ):
        yield shard_id, pa.concat_batches(list(chunks))


def _to_sparse_vector(task_id: int, vector: np.ndarray) -> Columns:
    """Encode a vector as its nonzero values and a compressed bitmap of their positions."""
    nonzero_mask = vector != 0
    bitmap = zlib.compress(np.packbits(nonzero_mask).tobytes())
    return {
        "task": [task_id],
        "places": [bitmap],
        "numbers": [vector[nonzero_mask].tobytes()],
    }


def _sum_sparse_vectors(
    sparse_vectors: Iterable[tuple[int, bytes, bytes]], size: int
) -> np.ndarray:
    total = np.zeros(size)
    for _, bitmap, values in sorted(sparse_vectors):
        nonzero_mask = np.unpackbits(
            np.frombuffer(zlib.decompress(bitmap), np.uint8), count=size
        )
        total[nonzero_mask.view(bool)] += np.frombuffer(values)
    return total


def tree_sum(
    df: DataFrame, kernel: Callable[[Batches], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the vectors of length `size` that a kernel yields across all partitions.

    Partial sums are tree-aggregated in a fixed order, so no process holds more than `FAN_IN` of
    them and the floating-point result is deterministic. They are transferred as sparse vectors.
    """
    schema = "task int, places binary, numbers binary"

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        yield _to_sparse_vector(
            TaskContext.get().partitionId(), sum(kernel(batches), np.zeros(size))
        )

    def sum_branch(batch: pa.RecordBatch) -> Columns:
        columns = (batch[name].to_pylist() for name in ("task", "places", "numbers"))
        return _to_sparse_vector(
            batch["branch"][0].as_py(), _sum_sparse_vectors(zip(*columns), size)
        )

    partial_sums = map_batches(df, sum_partition, schema)
    num_partials = df.rdd.getNumPartitions()
    while num_partials > FAN_IN:
        with_branch = partial_sums.withColumn(
            "branch", F.floor(F.col("task") / FAN_IN).cast("int")
        )
        partial_sums = map_groups(with_branch, ["branch"], sum_branch, schema)
        num_partials = math.ceil(num_partials / FAN_IN)
    return _sum_sparse_vectors(partial_sums.collect(), size)
