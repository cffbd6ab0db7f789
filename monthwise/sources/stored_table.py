"""A merge-on-read Parquet table updated through atomic, incremental loads."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthwise.core.frames import join_null_safe, get_latest_per_key, create_empty_df
from monthwise.core.skew import estimate_num_tasks
from monthwise.sources import storage
from monthwise.sources.tables import to_ddl

BUCKETS_SETTING = "spark.monthwise.tableBuckets"

_BUCKET = "_bucket"
_COMPACTION_PREFIX = "fold-from-"


class _Load(NamedTuple):
    """A load's subfolder and the buckets it contains."""

    child: str
    buckets: frozenset[int]

    @property
    def number(self) -> int:
        return int(self.child.partition("_")[0])

    @property
    def name(self) -> str:
        return self.child.split("_", 2)[2]

    @property
    def first(self) -> int:
        """The earliest load number covered by this load, within its own buckets."""
        return (
            int(self.name.removeprefix(_COMPACTION_PREFIX))
            if self.name.startswith(_COMPACTION_PREFIX)
            else self.number
        )


# Maps each bucket to an ordered subset of its loads.
_LoadsByBucket = Mapping[int, Sequence[_Load]]


class StoredTable:
    """A table that writes each load to a new subfolder, committed by Spark's `_SUCCESS` marker.

    An interrupted load therefore leaves the table unchanged. With a `key`, loads upsert; without
    one, they append.

    A keyed table is bucketed by its first key column, and a batch reads and writes only the
    affected buckets. The bucket count is fixed at the first load: the session's
    `spark.monthwise.tableBuckets`, or one per core. A bucket with more than `fold_every` loads is
    compacted to keep reads fast. Files are never deleted.

    `count_initial` estimates the row count of the first load. If it is large, each bucket is
    written by multiple tasks.

    Only one writer at a time is supported. An instance sees the loads committed before it was
    created, plus its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        key: Sequence[str] = (),
        fold_every: int = 16,
        count_initial: Callable[[], int] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.columns = dict(columns)
        self.key = list(key)
        self.fold_every = fold_every
        self._count_initial = count_initial
        self._loads: list[_Load] = []
        self._live: dict[int, list[_Load]] = {}
        partition_values = storage.list_partition_values(spark, f"{folder}/*", _BUCKET)
        for load_dir in storage.list_completed_subfolders(spark, folder):
            self._add(load_dir, partition_values.get(load_dir, ()))
        self._buckets = self._count_buckets()

    @property
    def loads(self) -> list[str]:
        """The names of the committed loads, in order."""
        return [load.name for load in self._loads]

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the current rows, optionally selecting only the key and `columns`.

        A bucket's base load, usually by far the largest, is only filtered and never aggregated.
        """
        delta_loads = {bucket: loads[1:] for bucket, loads in self._live.items()}
        if not self.key or not any(delta_loads.values()):
            return self._scan(self._live, columns).drop("_load")
        base_df = self._scan(
            {bucket: loads[:1] for bucket, loads in self._live.items()}, columns
        )
        delta_df = self._scan(delta_loads, columns)
        unchanged_df = self._without(base_df, delta_df.select(*self.key))
        return unchanged_df.drop("_load").unionByName(
            self._newest(delta_df, delta_loads)
        )

    def matching(
        self, keys: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Like `read`, but return only rows that match a row in `keys`.

        `keys` must contain the first key column and may contain other key columns.
        """
        bucket_loads = self._touched_by(keys)
        matched_df = join_null_safe(
            self._scan(bucket_loads, columns), keys, keys.columns, "left_semi"
        )
        return self._newest(matched_df, bucket_loads)

    def put(self, rows: DataFrame, load_name: str | None = None) -> None:
        """Upsert rows, or append them if the table has no key. Missing columns are set to null.

        `rows` must have at most one row per key. A named load that is already committed is skipped.
        """
        if load_name in self.loads:
            return
        expected_rows = (
            self._count_initial() if self._count_initial and not self._loads else 0
        )
        self._write(rows, load_name or "load", expected_rows)
        over_limit = {
            bucket: loads
            for bucket, loads in self._live.items()
            if len(loads) > self.fold_every
        }
        if over_limit:
            to_compact = (
                over_limit
                if self.key
                else {
                    bucket: _select_loads_to_compact(loads)
                    for bucket, loads in over_limit.items()
                }
            )
            first_number = min(loads[0].first for loads in to_compact.values())
            self._write(
                self._newest(self._scan(to_compact), to_compact),
                f"{_COMPACTION_PREFIX}{first_number}",
            )

    def put_newer(
        self, rows: DataFrame, version_cols: Sequence[str], load_name: str | None = None
    ) -> None:
        """Upsert only the rows whose version is newer than any stored for their key.

        This makes loads idempotent and order-independent. Keys must be unique and non-null.
        """
        existing_df = (
            self._scan(self._touched_by(rows), version_cols)
            .filter(F.isnotnull(version_cols[0]))
            .join(rows, self.key, "left_semi")
            .withColumnsRenamed(
                {name: f"_held_{name}" for name in (*self.key, *version_cols)}
            )
        )
        same_key = [F.col(name) == F.col(f"_held_{name}") for name in self.key]
        is_stale = F.struct(*version_cols) <= F.struct(
            *(f"_held_{name}" for name in version_cols)
        )
        self.put(rows.join(existing_df, [*same_key, is_stale], "left_anti"), load_name)

    def _count_buckets(self) -> int:
        if not self._loads:
            parallelism = str(self.spark.sparkContext.defaultParallelism)
            return (
                int(self.spark.conf.get(BUCKETS_SETTING, parallelism))
                if self.key
                else 1
            )
        layout = storage.read_document(self.spark, f"{self.folder}/_layout.json")
        if layout is None:
            raise ValueError(
                f"{self.folder} has loads but no _layout.json; load it anew elsewhere"
            )
        return layout["buckets"]

    def _bucket(self) -> Column:
        if not self.key:
            return F.lit(0)
        bucket_key = F.col(self.key[0]).cast(self.columns[self.key[0]])
        return F.pmod(F.xxhash64(bucket_key), F.lit(self._buckets))

    def _touched_by(self, rows: DataFrame) -> _LoadsByBucket:
        if not self._live or self._buckets == 1:
            return self._live
        bucket_ids = {
            bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
        }
        return {
            bucket: loads
            for bucket, loads in self._live.items()
            if bucket in bucket_ids
        }

    def _scan(
        self, bucket_loads: _LoadsByBucket, columns: Sequence[str] | None = None
    ) -> DataFrame:
        names = self.columns if columns is None else [*self.key, *columns]
        schema = to_ddl({name: self.columns[name] for name in names} | {"_load": "int"})
        dirs_by_load: dict[_Load, list[str]] = {}
        for bucket, loads in bucket_loads.items():
            for load in loads:
                dirs_by_load.setdefault(load, []).append(
                    f"{load.child}/{_BUCKET}={bucket}"
                )
        paths = [
            f"{self.folder}/{path}"
            for load, bucket_dirs in dirs_by_load.items()
            for path in (
                bucket_dirs if len(bucket_dirs) < len(load.buckets) else [load.child]
            )
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _newest(self, rows: DataFrame, bucket_loads: _LoadsByBucket) -> DataFrame:
        if self.key and any(len(loads) > 1 for loads in bucket_loads.values()):
            rows = get_latest_per_key(rows, self.key, ["_load"])
        return rows.drop("_load")

    def _without(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Anti-join `rows` with `keys`. Large key sets use a shuffle hash join to avoid sorting."""
        num_tasks = estimate_num_tasks(keys, keys.count())
        if num_tasks == 1:
            return join_null_safe(rows, keys, self.key, "left_anti")
        # Below the configured shuffle partition count, Spark would reshuffle and then coalesce.
        num_tasks = max(
            num_tasks, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        # Wrap the key in a struct to make the comparison null-safe.
        join_key = F.struct(*self.key)
        build_df = (
            keys.select(join_key.alias("_key"))
            .repartition(num_tasks, "_key")
            .hint("shuffle_hash")
        )
        return rows.join(build_df, join_key == F.col("_key"), "left_anti")

    def _dealt(self, bucketed_df: DataFrame, expected_rows: int) -> DataFrame:
        """Repartition to a few tasks per bucket. Each task sorts all its input before writing."""
        tasks_per_bucket = math.ceil(
            estimate_num_tasks(bucketed_df, expected_rows) / self._buckets
        )
        if tasks_per_bucket == 1 or not self.key:
            return (
                bucketed_df.hint("rebalance", _BUCKET)
                if self._buckets > 1
                else bucketed_df
            )
        partition_id = F.col(_BUCKET) * tasks_per_bucket + F.pmod(
            F.hash(*self.key), F.lit(tasks_per_bucket)
        )
        return bucketed_df.repartitionById(
            self._buckets * tasks_per_bucket, partition_id.cast("int")
        )

    def _write(self, rows: DataFrame, name: str, expected_rows: int = 0) -> None:
        if not self._loads:
            layout = {"buckets": self._buckets}
            storage.write_document(self.spark, f"{self.folder}/_layout.json", layout)
        load_number = self._loads[-1].number + 1 if self._loads else 0
        # The random component keeps a retry from colliding with an interrupted attempt's files.
        load_dir = f"{load_number:010d}_{uuid.uuid4().hex[:8]}_{name}"
        typed_df = rows.to(StructType.fromDDL(to_ddl(self.columns)))
        bucketed_df = typed_df.withColumns(
            {"_load": F.lit(load_number), _BUCKET: self._bucket()}
        )
        writer = self._dealt(bucketed_df, expected_rows).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.folder}/{load_dir}", partitionBy=_BUCKET)
        partition_values = storage.list_partition_values(
            self.spark, f"{self.folder}/{load_dir}", _BUCKET
        )
        self._add(load_dir, partition_values.get(load_dir, ()))

    def _add(self, load_dir: str, buckets: Iterable[str]) -> None:
        load = _Load(load_dir, frozenset(map(int, buckets)))
        self._loads.append(load)
        for bucket in load.buckets:
            retained = (
                prior
                for prior in self._live.get(bucket, ())
                if prior.number < load.first
            )
            self._live[bucket] = [*retained, load]


def _select_loads_to_compact(loads: Sequence[_Load]) -> Sequence[_Load]:
    """Select trailing loads, stopping at one that covers more loads than all later ones combined.

    Compacting only these rewrites each appended row a logarithmic number of times.
    """
    start, end = len(loads) - 2, loads[-1].number + 1
    while (
        start
        and loads[start].first - loads[start - 1].first <= end - loads[start].first
    ):
        start -= 1
    return loads[start:]
