"""Tests for jobs on a file system only Spark can access, simulating an object store or HDFS."""

from __future__ import annotations

import uuid

import pytest

from monthwise.plans.end_to_end import run_all_stages
from monthwise.sources import storage
from monthwise.sources.tables import read_tables
from tests.helpers import collect_sorted_rows


@pytest.fixture
def remote(spark, tmp_path):
    """Return a viewfs:// URI for a new directory. Local file APIs cannot resolve this scheme."""
    mount_table = f"store{uuid.uuid4().hex}"
    config_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(config_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data/output"


def test_pipeline_writes_resumes_and_replaces_output(spark, tiny, remote):
    wide_df, holidays_df = read_tables(spark, tiny, "region_values", "holidays")
    initial_rows = collect_sorted_rows(
        run_all_stages(wide_df, holidays_df, remote).rows
    )
    assert initial_rows == collect_sorted_rows(
        run_all_stages(wide_df, holidays_df, remote).rows
    )
    assert not storage.exists(spark, f"{remote}/prepared/_earlier")

    subset_df = run_all_stages(
        wide_df.filter("regionid % 2 = 0"), holidays_df, remote
    ).rows
    assert 0 < subset_df.count() < len(initial_rows)
    assert storage.exists(spark, f"{remote}/prepared/_earlier")
