"""Schemas and readers for the Parquet tables in a data folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from monthwise.functions.columns import quoted

_DOUBLE_ARRAY = "array<double>"
_CELL_COLUMNS = {
    "zip": "string",
    "city": "string",
    "state": "string",
    "year_month": "string",
    "median_value": "double",
}

# The wide table is omitted because its month columns vary between releases.
TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "zip_months": {**_CELL_COLUMNS, "cnt_holidays": "int"},
    "holidays": {"holiday_date": "string", "holiday_name": "string"},
    "region_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "release_date": "date",
        "line": "string",
    },
    "value_updates": {
        "update_id": "bigint",
        **_CELL_COLUMNS,
        "published_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "series_records": {
        "record_id": "bigint",
        "zip": "string",
        "channel": "string",
        "start_month": "string",
        "target": _DOUBLE_ARRAY,
        "cat": "array<int>",
        "dynamic_feat": f"array<{_DOUBLE_ARRAY}>",
    },
    "forecast_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "tuning_trials": {
        "trial_id": "bigint",
        "trial_name": "string",
        "status": "string",
        "learning_rate": "double",
        "mini_batch_size": "int",
        "num_cells": "int",
        "epochs": "int",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "failure_reason": "string",
    },
    "trial_forecasts": {
        "forecast_id": "bigint",
        "trial_id": "bigint",
        "zip": "string",
        "p10": _DOUBLE_ARRAY,
        "p50": _DOUBLE_ARRAY,
        "p90": _DOUBLE_ARRAY,
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str | None) -> DataFrame:
    """Read Parquet files, using the named table's declared schema if it has one."""
    reader = spark.read
    if name in TABLE_COLUMNS:
        reader = reader.schema(to_ddl(TABLE_COLUMNS[name]))
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]
