"""DataFrame utilities shared across operators."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from monthwise.functions.arrays import array_literal
from monthwise.functions.columns import ColumnOrName, quoted, scratch_name


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a ValueError listing any missing required columns. Matching is case-insensitive."""
    names = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in names]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame from dicts without starting a Python worker."""
    struct_array = array_literal(rows, f"struct<{schema}>")
    return spark.range(1, numPartitions=1).select(F.inline(struct_array))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it can be eliminated."""
    return create_literal_df(spark, [], schema).limit(0)


def aggregate_levels(
    rows: DataFrame,
    level_col: str,
    levels: Mapping[str, Sequence[str]],
    *aggregates: Column,
) -> DataFrame:
    """Compute aggregates for several named grouping sets in one pass.

    `level_col` holds each row's grouping set name, which distinguishes null keys from totals.
    """
    group_cols = list(dict.fromkeys(name for key in levels.values() for name in key))
    level_labels = []
    for name, key in levels.items():
        grouping_bits = "".join("0" if column in key else "1" for column in group_cols)
        level_labels.append(F.when(F.grouping_id() == int(grouping_bits, 2), name))
    grouped = rows.groupingSets([list(key) for key in levels.values()], *group_cols)
    return grouped.agg(F.coalesce(*level_labels).alias(level_col), *aggregates)


def add_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a projected expression into downstream filters and lambdas, re-evaluating it for
    every reference and array element. Generator output is not inlined.
    """
    fields = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", F.inline(F.array(fields)))


def explode_positions(
    rows: DataFrame,
    values: ColumnOrName,
    position: str = "position",
    value: str = "value",
) -> DataFrame:
    """Explode an array into one row per element, adding its zero-based position and value."""
    return rows.select("*", F.posexplode(values).alias(position, value))


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the highest-version row per key. Each task shuffles one row per key despite skew."""
    value_cols = [name for name in rows.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols))
    return rows.groupBy(*key).agg(latest.alias("latest")).select(*key, "latest.*")


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
) -> DataFrame:
    """Return the top `count` rows per group, with a one-based row number in `place`.

    Spark pushes limits of up to 1,000 below the shuffle, so a skewed group shuffles at most
    `count` rows from each task that contains it.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)


def top_n_per_large_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
) -> DataFrame:
    """Run `top_n_per_group` in two stages, for a few groups that each span all shuffle partitions.

    Each task's top rows are ranked within buckets, then across buckets. With n tasks, each step
    merges about sqrt(n) partial results, whereas a single stage would merge all n at once.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_col = scratch_name("heat")
    bucketed_df = rows.withColumn(
        bucket_col, F.spark_partition_id() % math.isqrt(num_partitions)
    )
    candidates_df = top_n_per_group(
        bucketed_df, [*group_cols, bucket_col], order_by, count
    ).drop(bucket_col)
    return top_n_per_group(candidates_df, group_cols, order_by, count)


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join on key columns that have the same names on both sides."""
    aliases = {name: scratch_name("right") for name in key}
    conditions = [F.equal_null(quoted(name), alias) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_large(
    left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that both grow with the data and have few rows per key.

    Spark's size estimates assume one element per array, so it would broadcast series tables that
    are far too large. Inputs just aggregated by the join key need no additional shuffle.
    """
    return left.join(right.hint("merge"), key, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A scan known to use at least half the cores is returned as is, so large inputs never shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = df.rdd.getNumPartitions()
    if num_tasks <= num_cores:
        # Small files are split too, but a Parquet row group is read entirely by one split.
        num_tasks = min(num_tasks, len(df.inputFiles()) or num_tasks)
    return df.repartition(num_cores) if 2 * num_tasks < num_cores else df


def split_by_time_range(
    rows: DataFrame, time_col: str, num_splits: int
) -> list[DataFrame]:
    """Split rows into at most `num_splits` consecutive time ranges with similar row counts.

    Every row belongs to exactly one split; rows with a null time go into the first.
    """
    if num_splits < 2:
        return [rows]
    quantiles = [i / num_splits for i in range(1, num_splits)]
    # Collect the boundaries as strings to avoid time zone conversion.
    bounds = rows.select(
        F.percentile_approx(time_col, quantiles, 100).cast("array<string>")
    ).first()[0]
    timestamp = F.col(time_col)
    splits = []
    remaining_df = rows
    for bound in dict.fromkeys(bounds or []):
        splits.append(remaining_df.filter(timestamp.isNull() | (timestamp <= bound)))
        remaining_df = rows.filter(timestamp > bound)
    return [*splits, remaining_df]


def content_digest(*dfs: DataFrame) -> str:
    """Hash the DataFrames' schemas and rows, ignoring row order, file layout and partitioning."""
    digest = hashlib.sha256()
    for df in dfs:
        # Spark's hash skips nulls, so also hash a null mask and cast complex types to strings.
        names = [quoted(field.name) for field in df.schema]
        value_exprs = (
            name if isinstance(field.dataType, AtomicType) else f"string({name})"
            for name, field in zip(names, df.schema)
        )
        null_mask = ", ".join(f"isnull({name})" for name in names)
        checksum = f"sum(cast(xxhash64({', '.join(value_exprs)}, array({null_mask})) AS decimal(38)))"
        digest.update(
            repr((df.dtypes, *df.selectExpr(f"{checksum} AS total").first())).encode()
        )
    return digest.hexdigest()
