"""Tests for joins, ranking and splits on skewed input, and for checkpoint and work directories."""

from __future__ import annotations

import datetime
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from monthwise.core import execution, frames, skew
from monthwise.session import apply_default_settings
from monthwise.streaming.feed import replay_table
from monthwise.streaming.series import LatestValues
from tests.helpers import frame, collect_sorted_rows, session_settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key, mostly as exact duplicates."""
    rng = random.Random(0)
    rows = [("hot", rng.choice([7, 7, 7, rng.randrange(40)])) for _ in range(400)]
    rows += [
        (rng.choice([None, *map(str, range(90))]), rng.randrange(9)) for _ in range(400)
    ]
    return frame(spark, "key string, value int", rng.sample(rows, len(rows)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, large_data_plans, how):
    lookup_df = frame(
        spark, "key string, label int", [("hot", 1), (None, 2), ("3", 3), ("x", 4)]
    )
    joined_df = skew.join_lookup(
        skewed, skew.checkpoint_and_measure(lookup_df), ["key"], how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        frames.join_null_safe(skewed, lookup_df, ["key"], how)
    )


@pytest.mark.parametrize(("partitions", "content"), [(16, "0"), (1, "id")])
def test_hot_key_is_distributed_across_partitions(
    spark, large_data_plans, partitions, content
):
    df = spark.range(4000, numPartitions=partitions).selectExpr("'hot' AS key", content)
    lookup = skew.checkpoint_and_measure(
        frame(spark, "key string, label int", [("hot", 1)])
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew.join_lookup(execution.checkpoint(df), lookup, ["key"])
        partition_counts = (
            joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
        assert partition_counts.agg(F.max("count")).first()[0] <= 2000


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df = frame(spark, "key string, list array<double>", [("x" * 900, [0.0] * 9)])
    measured = skew.checkpoint_and_measure(df)
    assert measured.rows == 1 and 972 <= measured.size < 1100
    for threshold, expected in [("1100", True), ("900", False)]:
        with session_settings(spark, {skew.BROADCAST_BYTES_SETTING: threshold}):
            assert measured.fits_broadcast is expected


@pytest.mark.parametrize("count", [1, 30, 1001])
def test_top_n_per_large_group_matches_top_n_per_group(skewed, count):
    top_n_args = ["key"], [F.desc("value")], count
    result_df = frames.top_n_per_large_group(skewed.repartition(8), *top_n_args)
    assert result_df.columns == ["key", "value", "place"]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        frames.top_n_per_group(skewed, *top_n_args)
    )


def test_aggregate_levels_distinguishes_null_key_from_total(spark):
    df = frame(spark, "state string", [("AA",), (None,), (None,)])
    result_df = frames.aggregate_levels(
        df, "level", {"state": ["state"], "all": []}, F.count("*")
    )
    assert collect_sorted_rows(result_df) == [
        ("AA", "state", 1),
        (None, "all", 3),
        (None, "state", 2),
    ]


def test_only_scans_with_few_partitions_are_repartitioned(spark, output):
    cores = spark.sparkContext.defaultParallelism
    spark.range(100_000, numPartitions=1).select(F.rand(0).alias("x")).write.parquet(
        output
    )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1k"}):
        partition_ids = frames.repartition_small_scan(
            spark.read.parquet(output)
        ).select(F.spark_partition_id())
        assert 2 * partition_ids.distinct().count() >= cores
    partitioned_df = spark.range(100, numPartitions=3 * cores)
    assert frames.repartition_small_scan(partitioned_df) is partitioned_df


def test_split_by_time_range_returns_each_row_once_in_order(spark):
    days = [datetime.datetime(2020, 1, day) for day in [*range(1, 21), *[5] * 10]]
    df = frame(spark, "time timestamp_ntz", [(day,) for day in [None, *days]])
    splits = [
        [row.time for row in split.collect()]
        for split in frames.split_by_time_range(df, "time", 3)
    ]
    splits[0].remove(None)
    assert len(splits) == 3 and [
        day for split in splits for day in sorted(split)
    ] == sorted(days)


def test_checkpoints_and_work_dirs_use_configured_directory(spark):
    shared_dir = spark.conf.get(execution.CHECKPOINT_SETTING)
    existing_checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    checkpointed_df = execution.checkpoint(spark.range(3))
    assert (
        set(Path(shared_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert execution.new_work_dir(spark, "job").startswith(shared_dir)


def test_defaults_do_not_override_explicit_session_settings(spark):
    config_key = "spark.sql.files.openCostInBytes"
    assert spark.conf.get(config_key) == "256k"
    with session_settings(spark, {config_key: "8m"}):
        apply_default_settings(spark)
        assert spark.conf.get(config_key) == "8m"


def test_reading_and_streaming_do_not_modify_session_config(spark, tiny, output):
    session = spark.newSession()
    original_conf = session.conf.getAll
    LatestValues(session, output).catch_up(
        replay_table(session, tiny, "value_updates", batches=1)
    )
    assert session.conf.getAll == original_conf


def test_content_digest_ignores_row_order_and_detects_changes(spark):
    def compute_digest(*rows):
        return frames.content_digest(
            frame(spark, "a int, b int, list array<int>", rows)
        )

    row_a, row_b = (1, None, [1, None]), (2, 2, None)
    assert compute_digest(row_a, row_b) == compute_digest(row_b, row_a)
    variants = [
        [row_a],
        [row_a, row_a],
        [(None, 1, [1, None])],
        [(1, None, [None, 1])],
        [],
    ]
    assert len({compute_digest(*rows) for rows in variants}) == len(variants)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
