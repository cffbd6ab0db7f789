"""Streaming feed readers and duplicate detection across micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from monthwise.core.execution import new_work_dir
from monthwise.sources.files import with_file_metadata
from monthwise.sources.tables import TABLE_COLUMNS, read_table, to_ddl, table_path


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the named table's schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(to_ddl(TABLE_COLUMNS[table]))
        .parquet(folder)
    )


def read_line_feed(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each `line` of the text files matching `pattern`, with source file metadata."""
    reader = _create_stream_reader(spark, files_per_batch).option(
        "pathGlobFilter", pattern
    )
    return with_file_metadata(reader.text(folder)).withColumnRenamed("value", "line")


def replay_table(
    spark: SparkSession, data_dir: str, table: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of about `batches` micro-batches, for backfills.

    A table with enough files is streamed in place. Otherwise it is first split into smaller files
    in a work directory.
    """
    df = read_table(spark, data_dir, table)
    folder = table_path(data_dir, table)
    num_files = len(df.inputFiles())
    if num_files < max(batches, 2):
        folder = new_work_dir(spark, f"replay-{table}")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            folder
        )
        num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_feed(spark, folder, table, math.ceil(num_files / batches))


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add `batch_time`, the micro-batch timestamp, which is stable on replay after a restart."""
    return stream.withColumn("batch_time", F.current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate that flags groups first seen in this batch. Requires `with_batch_time`."""
    return F.min("batch_time") == F.max("batch_time")


def flag_new_rows(stream: DataFrame) -> DataFrame:
    """Deduplicate each batch and set `is_new` on rows not seen in an earlier batch.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a repeatedly
    redelivered update does not cause task skew.
    """
    return (
        with_batch_time(stream)
        .groupBy(*stream.columns)
        .agg(is_new_group().alias("is_new"))
    )
