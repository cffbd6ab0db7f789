"""Helpers for folders and small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    fs, source = _get_filesystem_and_path(spark, path)
    _, target = _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def get_storage_usage(spark: SparkSession, folder: str) -> dict[str, int]:
    """Count files and bytes under a folder, skipping top-level entries starting with `_` or `.`."""
    fs, pattern = _get_filesystem_and_path(spark, f"{folder}/[!_.]*")
    summaries = [
        fs.getContentSummary(status.getPath())
        for status in fs.globStatus(pattern) or []
    ]
    return {
        "files": sum(summary.getFileCount() for summary in summaries),
        "bytes": sum(summary.getLength() for summary in summaries),
    }


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subfolders that contain a `_SUCCESS` marker."""
    fs, pattern = _get_filesystem_and_path(spark, f"{folder}/*/_SUCCESS")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def list_partition_values(
    spark: SparkSession, table_glob: str, column: str
) -> dict[str, list[str]]:
    """Return the partition values of `column` by table name, for tables matching `table_glob`."""
    fs, pattern = _get_filesystem_and_path(spark, f"{table_glob}/{column}=*")
    values_by_table: dict[str, list[str]] = {}
    for status in fs.globStatus(pattern) or []:
        *_, table, partition = status.getPath().toString().split("/")
        values_by_table.setdefault(table, []).append(
            partition.removeprefix(f"{column}=")
        )
    return values_by_table


def write_document(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a report, manifest or model parameters to a single JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, default=str).encode())
    finally:
        stream.close()


def read_document(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON document. Return None if it is missing or invalid, e.g. after a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = getattr(spark._jvm, "org.apache.commons.io.IOUtils").toByteArray(
            stream
        )
    finally:
        stream.close()
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None
