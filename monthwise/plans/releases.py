"""Jobs that load monthly releases of wide CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.core.execution import run_concurrently
from monthwise.core.frames import create_empty_df
from monthwise.core.skew import SizedCheckpoint, checkpoint_and_measure
from monthwise.operators import releases
from monthwise.plans.job import JobResult, finish_job, log
from monthwise.sources.sinks import write_parquet
from monthwise.sources.storage import exists
from monthwise.sources.stored_table import StoredTable
from monthwise.sources.tables import to_ddl


def _get_headers_and_dates(lines: DataFrame) -> tuple[SizedCheckpoint, list[str]]:
    """Return the file headers and the sorted release dates.

    The dates are safe to collect because their count is bounded by the calendar range.
    """
    headers, date_rows = run_concurrently(
        lines.sparkSession,
        lambda: releases.parse_file_headers(lines),
        lambda: lines.select("release_date").distinct().collect(),
    )
    return headers, sorted(str(row.release_date) for row in date_rows)


def _ingest_release(
    lines: DataFrame, headers: SizedCheckpoint, output: str, date: str
) -> dict[str, int]:
    """Write one release's `cells` and `quarantine` partitions, and return its line counts."""
    release_lines = lines.filter(F.col("release_date") == date)
    validated = checkpoint_and_measure(
        releases.validate_lines(release_lines, headers), rejected=F.count("reason")
    )
    tables = {
        "cells": releases.get_accepted_cells(validated.frame),
        "quarantine": releases.rejected_lines(validated.frame),
    }
    for name, df in tables.items():
        write_parquet(df.drop("release_date"), output, f"{name}/release_date={date}")
    if rejected_count := validated.metrics["rejected"]:
        log.warning(
            "%d of the %d lines of release %s were rejected",
            rejected_count,
            validated.rows,
            date,
        )
    return {"lines": validated.rows, "rejected_lines": rejected_count}


def ingest_releases(lines: DataFrame, output: str) -> JobResult:
    """Write each release's accepted cells to `cells` and its rejected lines to `quarantine`.

    Both tables are partitioned by release date, and a release overwrites only its own partitions.
    """
    spark = lines.sparkSession
    headers, dates = _get_headers_and_dates(lines)
    load_tasks = (
        partial(_ingest_release, lines, headers, output, date) for date in dates
    )
    counts = dict(zip(dates, run_concurrently(spark, *load_tasks)))
    path = f"{output}/cells"
    schema = to_ddl(releases.CELL_COLUMNS)
    table_exists = exists(spark, path)
    cells = (
        spark.read.schema(schema).parquet(path)
        if table_exists
        else create_empty_df(spark, schema)
    )
    return finish_job(
        cells.select(*releases.CELL_COLUMNS), output, cells=path, releases=counts
    )


def merged_panel_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by `merge_releases`.

    Use `releases.explode_merged_panel` to convert its rows to long format.
    """
    return StoredTable(
        spark, f"{output}/panel", releases.MERGED_COLUMNS, ["zip", "block"]
    )


def merge_releases(lines: DataFrame, output: str) -> JobResult:
    """Merge new or changed releases into `panel` one at a time; the latest takes precedence.

    Malformed lines are written to `skipped`.
    """
    spark = lines.sparkSession
    panel = merged_panel_table(spark, output)
    line_key = ["file_name", "line_no"]
    skipped = StoredTable(
        spark, f"{output}/skipped", releases.REJECTED_COLUMNS, line_key
    )
    digest_agg = F.md5(
        F.sum(F.xxhash64(*line_key, "line").cast("decimal(38)")).cast("string")
    )
    headers, release_digests = run_concurrently(
        spark,
        lambda: releases.parse_file_headers(lines, ["zip"]),
        lambda: lines.groupBy(F.col("release_date").cast("string"))
        .agg(digest_agg)
        .collect(),
    )
    merged_dates = []
    for date, digest in sorted(release_digests):
        previous_loads = [
            load_id for load_id in panel.loads if load_id.startswith(date)
        ]
        if previous_loads and previous_loads[-1].endswith(digest):
            continue
        release_lines = lines.filter(F.col("release_date") == date)
        validated = checkpoint_and_measure(
            releases.validate_lines(release_lines, headers), rejected=F.count("reason")
        )
        if validated.metrics["rejected"]:
            skipped.put(releases.rejected_lines(validated.frame))
        existing = panel.matching(
            validated.frame.select("zip").distinct(), ["statements"]
        )
        merged = releases.merge_statements(
            releases.collect_release_statements(validated.frame), existing
        )
        panel.put(merged, f"{date}-{len(previous_loads)}-{digest}")
        merged_dates.append(date)
    return finish_job(
        releases.explode_merged_panel(panel.read(["merged"])),
        output,
        merged_releases=merged_dates,
    )
