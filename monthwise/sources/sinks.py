"""Writers for job output.

Each writer saves one dataset to a named subfolder of the output folder and returns its path.
`files` sets the number of output files; by default each task writes its own. Failed writes raise.

Writing an existing dataset replaces it. The new version is fully staged in `_incoming` before it
is swapped in, so a failed write leaves the previous output intact. Nothing is deleted: the
replaced version is archived in `_earlier`.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame

from monthwise.sources import storage

# Use RFC 4180 quoting and disable trimming, since labels may differ only by trailing whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so limit each file to about 100 MB.
CSV_ROWS_PER_FILE = 2_000_000


def _write(
    rows: DataFrame, folder: str, name: str, files: int | None, **options: str | int
) -> str:
    spark = rows.sparkSession
    path = f"{folder}/{name}"
    writer = (rows.repartition(files) if files else rows).write
    if not storage.exists(spark, path):
        writer.save(path, **options)
        return path
    run_id = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{folder}/_incoming/{run_id}"
    writer.save(staging_path, **options)
    storage.rename(spark, path, f"{folder}/_earlier/{run_id}/{name}")
    storage.rename(spark, staging_path, path)
    return path


def write_csv(rows: DataFrame, folder: str, name: str, files: int | None = None) -> str:
    """Write CSV with a header line."""
    limit = 0 if files else CSV_ROWS_PER_FILE
    return _write(
        rows, folder, name, files, format="csv", maxRecordsPerFile=limit, **CSV_DIALECT
    )


def write_json_lines(
    rows: DataFrame, folder: str, name: str, files: int | None = None
) -> str:
    """Write one JSON object per row. Null fields are omitted; nulls in arrays are preserved."""
    return _write(rows, folder, name, files, format="json")


def write_parquet(
    rows: DataFrame, folder: str, name: str, files: int | None = None
) -> str:
    """Write a Parquet table, or one partition of it."""
    return _write(rows, folder, name, files, format="parquet")


def write_partitioned(
    rows: DataFrame, folder: str, name: str, partition_col: str
) -> str:
    """Write a Parquet table partitioned by `partition_col`."""
    return _write(rows, folder, name, None, format="parquet", partitionBy=partition_col)


def write_and_read_back(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame backed by the written files."""
    return rows.sparkSession.read.schema(rows.schema).parquet(
        write_parquet(rows, folder, name)
    )
