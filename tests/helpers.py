"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import itertools
import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.core.skew import BROADCAST_BYTES_SETTING, MAX_GROUP_ROWS_SETTING
from monthwise.functions.months import format_month, parse_month
from monthwise.sources.stored_table import StoredTable
from monthwise.sources.tables import TABLE_COLUMNS, to_ddl

NAN, INF = math.nan, math.inf

# Force large-data plans on small inputs: disable broadcasts and lower the hot-key threshold.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    MAX_GROUP_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def frame(spark, schema, rows):
    """Create a DataFrame from literal rows; `schema` is a DDL string or a table name."""
    if schema in TABLE_COLUMNS:
        schema = to_ddl(TABLE_COLUMNS[schema])
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def make_panel_rows(zip_code, first_month, values, city="Alder", state="AA"):
    """Build panel rows for consecutive months starting at `first_month`."""
    start = parse_month(first_month)
    return [
        (
            zip_code,
            city,
            state,
            format_month(start + i),
            value,
            None if value is None else i % 3,
        )
        for i, value in enumerate(values)
    ]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def write_lines(path, *lines):
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_sorted_lines(directory):
    """Return the sorted lines of all Spark part files in a directory."""
    part_files = Path(directory).glob("part-*")
    return sorted(line for path in part_files for line in path.read_text().splitlines())


def read_json_lines(directory):
    """Parse the records in a JSON Lines output directory."""
    return [json.loads(line) for line in read_sorted_lines(directory)]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at_load(table, number, written=False):
    """Inject and expect a failure just before a table's n-th load, or just after if `written`."""
    original_put = StoredTable.put
    load_counter = itertools.count(1)

    def failing_put(self, rows, load=None):
        should_fail = self.folder.endswith(f"/{table}") and next(load_counter) == number
        if written or not should_fail:
            original_put(self, rows, load)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(StoredTable, "put", failing_put)
        yield


def _sort_key(row):
    exact_keys = [
        (v is None, repr(v)) if not isinstance(v, (float, list)) else (False, "")
        for v in row
    ]
    return exact_keys, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _sort_table(table):
    """Sort by scalar columns, with floats last so that rounding does not affect the order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in scalar_fields])


def _assert_columns_close(actual, expected, name):
    """Assert that two columns match within float tolerance. Null and NaN differ, even in lists."""
    assert actual.is_null() == expected.is_null(), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert (
            actual.value_lengths() == expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_columns_close(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=5e-10, atol=5e-10, err_msg=name
        )
    else:
        assert (
            actual == expected
        ), f"{name} differs:\n{expected[:2000].diff(actual[:2000])[:500]}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same schema and rows as the DuckDB query, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    actual = _sort_table(df.toArrow())
    expected = _sort_table(expected)
    assert len(actual) == len(expected)
    for name in expected.column_names:
        _assert_columns_close(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )
