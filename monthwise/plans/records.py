"""Job that ingests externally produced series records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from monthwise.core.execution import run_concurrently
from monthwise.plans.job import JobResult, finish_job, log
from monthwise.settings import CHANNELS
from monthwise.sources.files import read_record_lines
from monthwise.sources.sinks import write_and_read_back
from monthwise.sources.tables import TABLE_COLUMNS, read_table, table_path

_TABLE_NAME = "series_records"


def _load_channel(
    spark: SparkSession, folder: str, output: str, channel: str
) -> dict[str, int]:
    lines = read_record_lines(spark, folder, channel)
    partition = f"channel={channel}"
    valid_records = (
        lines.filter(F.isnull("reason"))
        .select(*TABLE_COLUMNS[_TABLE_NAME])
        .drop("channel")
    )
    rejected_lines = lines.filter(F.isnotnull("reason")).select(
        "file_name", "line_no", "reason", "line"
    )
    loaded_count = write_and_read_back(
        valid_records, output, f"{_TABLE_NAME}.parquet/{partition}"
    ).count()
    quarantined_count = write_and_read_back(
        rejected_lines, output, f"quarantine/{partition}"
    ).count()
    if quarantined_count:
        log.warning(
            "%d lines of channel %s were quarantined", quarantined_count, channel
        )
    return {"loaded": loaded_count, "quarantined": quarantined_count}


def import_records(
    spark: SparkSession, folder: str, output: str, channels: Sequence[str] = CHANNELS
) -> JobResult:
    """Load each channel's JSON Lines directory into the `series_records.parquet` table.

    Malformed lines are written to `quarantine`. Both tables are partitioned by channel, and
    loading a channel overwrites only its own partitions.
    """
    load_tasks = (
        partial(_load_channel, spark, folder, output, channel) for channel in channels
    )
    counts = dict(zip(channels, run_concurrently(spark, *load_tasks)))
    records = read_table(spark, output, _TABLE_NAME).select(*TABLE_COLUMNS[_TABLE_NAME])
    return finish_job(
        records, output, records=table_path(output, _TABLE_NAME), channels=counts
    )
