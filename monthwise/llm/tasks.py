"""Process text in Python workers in size-bounded batches, regardless of Spark's batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from monthwise.llm.arrays import batch_slices, count_by_value
from monthwise.models.batches import Batches, Columns, map_batches

# Small enough for the arrays derived from one batch of text to fit in the CPU cache.
BATCH_BYTES = 2**19
# A task flushes its partial counts once it has buffered more than this many distinct keys.
_MAX_BUFFERED_KEYS = 2**19

Kernel = Callable[..., Any]


def rebatch_by_bytes(
    batches: Iterable[Iterable[pa.Array]], batch_bytes: int = BATCH_BYTES
) -> Iterator[list[list]]:
    """Split batches by the byte size of their first column, yielding the columns as lists."""
    for texts, *other_columns in batches:
        # Adding a fixed per-row overhead also bounds the number of rows.
        for row_slice in batch_slices(
            pc.binary_length(texts).fill_null(0).to_numpy() + 64, batch_bytes
        ):
            yield [column[row_slice].to_pylist() for column in (texts, *other_columns)]
    # Workers are reused across tasks and would otherwise retain their largest batch's memory.
    pa.default_memory_pool().release_unused()


def iter_batch_columns(batches: Batches) -> Iterator[list[pa.Array]]:
    """Yield each batch as a list of columns."""
    return (batch.columns for batch in batches)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield each row as a tuple. The first column must be binary."""
    for columns in rebatch_by_bytes(iter_batch_columns(batches)):
        yield from zip(*columns)


def make_text_udf(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a binary column followed by any other columns.

    Each task calls `kernel_factory` once. The kernel takes one list per column and returns one
    value per row; for a struct return type, it returns one such sequence per field.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        column_batches = (
            batch if isinstance(batch, tuple) else (batch,) for batch in batches
        )
        for columns in rebatch_by_bytes(column_batches, batch_bytes):
            result = kernel(*columns)
            if pa.types.is_struct(arrow_type):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(result, arrow_type)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=list(arrow_type))
            else:
                yield pa.array(result, arrow_type)

    # Mark as nondeterministic so Spark does not inline the call into each filter or field using it.
    return F.arrow_udf(evaluate, data_type).asNondeterministic()


class KeyCounter:
    """Running counts of 64-bit keys."""

    def __init__(self) -> None:
        self._parts = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        self._unmerged = 0

    def __len__(self) -> int:
        return len(self._parts[0][0])

    def add(self, keys: np.ndarray) -> None:
        self._parts.append(count_by_value(keys))
        self._unmerged += len(self._parts[-1][0])
        if self._unmerged > max(len(self), _MAX_BUFFERED_KEYS):
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge the partial counts and return the keys in ascending order with their totals."""
        non_empty = [part for part in self._parts if len(part[0])] or self._parts[:1]
        merged = (
            non_empty[0]
            if len(non_empty) == 1
            else count_by_value(*map(np.concatenate, zip(*non_empty)))
        )
        self._parts, self._unmerged = [merged], 0
        return merged


def count_keys(
    df: DataFrame,
    text: Column,
    group: Column,
    extract_keys: Callable[[list[bytes]], Iterable[np.ndarray]],
) -> DataFrame:
    """Count the keys extracted from each group's texts, returning `group`, `key` and `count`.

    Counts are pre-aggregated within each task, so a frequent key shuffles only one row per flush.
    """

    def flush(counters: dict[str, KeyCounter]) -> Iterator[Columns]:
        while counters:
            group_name, counter = counters.popitem()
            keys, totals = counter.totals()
            group_names = pa.repeat(pa.scalar(group_name, pa.string()), len(keys))
            yield {"group": group_names, "key": keys.view(np.int64), "count": totals}

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counters: dict[str, KeyCounter] = {}
        for texts, group_names in rebatch_by_bytes(iter_batch_columns(batches)):
            texts_by_group: dict[str, list[bytes]] = {}
            for group_name, row_text in zip(group_names, texts):
                texts_by_group.setdefault(group_name, []).append(row_text)
            for group_name, group_texts in texts_by_group.items():
                for keys in extract_keys(group_texts):
                    counters.setdefault(group_name, KeyCounter()).add(keys)
            if (
                sum(map(len, counters.values())) > _MAX_BUFFERED_KEYS
                or len(counters) > 16
            ):
                yield from flush(counters)
        yield from flush(counters)

    schema = "group string, key bigint, count bigint"
    partial_counts = map_batches(
        df.select(text, group.cast("string")), count_partition, schema
    )
    return partial_counts.groupBy("group", "key").agg(F.sum("count").alias("count"))
