"""Skew-aware joins and splits for data in which one key holds a large share of the rows.

Three session settings control them. These affect only the execution plan, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from monthwise.core.execution import checkpoint
from monthwise.core.frames import join_null_safe
from monthwise.functions.arrays import inclusive_range
from monthwise.functions.columns import quoted, scratch_name

BROADCAST_BYTES_SETTING = "spark.monthwise.maxBroadcastBytes"
MAX_GROUP_ROWS_SETTING = "spark.monthwise.maxGroupRows"
TASK_ROWS_SETTING = "spark.monthwise.taskRows"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
DEFAULT_MAX_GROUP_ROWS = 100_000
DEFAULT_TASK_ROWS = 750_000

# A key outside the 100,000 most frequent has under 1/100,000 of the rows and is joined unsalted.
MAX_SALTED_KEYS = 100_000

# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 8
_HASHED_TYPES = (NumericType, StringType, DateType, TimestampType, TimestampNTZType)


def get_max_group_rows(rows: DataFrame) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def estimate_num_tasks(rows: DataFrame, count: int) -> int:
    """Estimate the number of tasks needed to sort or hash `count` narrow rows efficiently.

    Spark sizes tasks by compressed bytes, which can put many millions of panel rows in one task.
    """
    rows_per_task = int(
        rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    return max(1, math.ceil(count / rows_per_task))


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpointed DataFrame with upper bounds on its row count and size in bytes."""

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        conf = self.frame.sparkSession.conf
        return self.size <= int(
            conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )

    def narrowed(self, df: DataFrame) -> SizedCheckpoint:
        """Return size bounds for a DataFrame that is derived from this one and is no larger.

        Reuses bounds within the broadcast threshold to save a job; otherwise measures `df`.
        """
        return (
            replace(self, frame=df)
            if self.fits_broadcast
            else checkpoint_and_measure(df)
        )


def _estimate_row_bytes(schema: StructType) -> Column:
    size = F.lit(8 * (len(schema) + 1)).cast("bigint")
    for field in schema:
        name, dtype = quoted(field.name), field.dataType
        if isinstance(dtype, (StringType, BinaryType)):
            size += F.zeroifnull(F.octet_length(name))
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            size += 8 * F.zeroifnull(F.array_size(name))
        elif not isinstance(dtype, AtomicType):
            size += 2 * F.zeroifnull(F.octet_length(F.to_json(name)))
    return size


def checkpoint_and_measure(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **metrics: Column,
) -> SizedCheckpoint:
    """Checkpoint a DataFrame, computing its row count, size and extra metrics in the same pass."""
    all_metrics = {
        "_rows": F.count("*"),
        "_size": F.sum(_estimate_row_bytes(rows.schema)),
        **metrics,
    }
    observation = Observation()
    aggregates = (expr.alias(name) for name, expr in all_metrics.items())
    df = materialize(rows.observe(observation, *aggregates))
    observed = dict(observation.get)
    return SizedCheckpoint(
        df, observed.pop("_rows"), observed.pop("_size") or 0, observed
    )


def join_lookup(
    rows: DataFrame, lookup: SizedCheckpoint, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join to a lookup table that has one row per key.

    A lookup within the broadcast threshold is broadcast. Otherwise hot keys are salted to spread
    their rows across tasks, and their lookup rows are replicated for each salt.
    """
    if lookup.fits_broadcast:
        return join_null_safe(rows, F.broadcast(lookup.frame), key, how)

    hash_col, num_salts_col, salt_col = map(scratch_name, ("key", "ways", "salt"))
    key_hash = F.xxhash64(*map(quoted, key)).alias(hash_col)
    hot_keys_df = F.broadcast(
        _find_hot_keys(rows, key_hash).toDF(hash_col, num_salts_col)
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.select("*", key_hash).join(hot_keys_df, hash_col, "left")
        return joined_df.withColumn(salt_col, salt_expr).drop(hash_col, num_salts_col)

    # Hashing the content spreads rows within a partition, and the partition id spreads exact
    # duplicates from different partitions. Both are deterministic across task retries.
    content_cols = [
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, _HASHED_TYPES)
    ]
    salted_df = add_salt(
        rows, F.pmod(F.hash(F.spark_partition_id(), *content_cols), num_salts)
    )
    replicated_lookup_df = add_salt(
        lookup.frame, F.explode(inclusive_range(0, num_salts - 1))
    )
    return join_null_safe(salted_df, replicated_lookup_df, [*key, salt_col], how).drop(
        salt_col
    )


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash and salt count of each key that has too many rows for one task."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_rows = get_max_group_rows(rows)
    num_salts = F.least(
        F.ceil(F.col("count") / max_rows), F.lit(num_partitions * _SALTS_PER_TASK)
    ).cast("int")
    return checkpoint(
        rows.groupBy(key_hash)
        .count()
        .filter(F.col("count") > max_rows)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .withColumn("count", num_salts)
    )


def split_oversized_groups(
    rows: SizedCheckpoint, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none)."""
    max_rows = get_max_group_rows(rows.frame)
    if rows.rows <= max_rows:
        return rows.frame, None
    counts_df = rows.frame.groupBy(*group_cols).count()
    oversized_keys = checkpoint_and_measure(
        counts_df.filter(F.col("count") > max_rows).select(*group_cols)
    )
    if not oversized_keys.rows:
        return rows.frame, None
    regular_df = join_lookup(rows.frame, oversized_keys, group_cols, "left_anti")
    return regular_df, join_lookup(rows.frame, oversized_keys, group_cols, "left_semi")
