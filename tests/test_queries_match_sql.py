"""Tests that each query matches its reference SQL statement, where one is defined."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from monthwise.queries import catalog
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    frame,
    session_settings,
)

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in catalog().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Queries whose plan depends on the measured data size.
SIZE_DEPENDENT = [
    "build_series_datasets",
    "calibrate_forecast_intervals",
    "category_dictionary",
    "check_series_records",
    "city_value_series",
    "encode_panel_rows",
    "find_label_conflicts",
    "ingest_wide_csv_releases",
    "join_forecasts_to_actuals",
    "rank_zips_within_city",
    "short_history_forecast",
    "stream_interval_breaches",
    "validate_panel_rows",
    "value_version_history",
    "worst_forecast_series",
]

# Queries that handle timestamps or nullable arrays, which time zone or ANSI mode could affect.
SESSION_SENSITIVE = [
    "check_series_records",
    "daily_series_from_events",
    "score_series_batch",
    "stream_feed_monitor",
    "updates_as_of_year_start",
    "upsert_panel_updates",
]


@pytest.fixture(scope="class")
def comparisons(request, spark):
    """Run the test class's selected cases concurrently with its session settings.

    A single test query is too small to use all the cores.
    """

    def compare(name, data_dir):
        query, sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    )
    cases = [(params["name"], params["folder"]) for params in selected_params]
    with session_settings(spark, request.cls.settings), ThreadPoolExecutor(6) as pool:
        yield {
            (name, folder): pool.submit(compare, name, request.getfixturevalue(folder))
            for name, folder in cases
        }
        pool.shutdown(cancel_futures=True)


class TestDefaultSession:
    settings = {}

    @pytest.mark.parametrize("folder", ["small", "awkward", "empty"])
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, comparisons, name, folder):
        comparisons[name, folder].result()


class TestPlansForLargeData:
    settings = LARGE_DATA_SETTINGS

    @pytest.mark.parametrize("folder", ["awkward"])
    @pytest.mark.parametrize("name", SIZE_DEPENDENT)
    def test_query_matches_reference_sql(self, comparisons, name, folder):
        comparisons[name, folder].result()


class TestOtherTimeZoneWithoutAnsiMode:
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ansi.enabled": "false",
    }

    @pytest.mark.parametrize("folder", ["awkward"])
    @pytest.mark.parametrize("name", SESSION_SENSITIVE)
    def test_query_matches_reference_sql(self, comparisons, name, folder):
        comparisons[name, folder].result()


@pytest.mark.parametrize(
    "stated",
    [
        "'b', [1.0, NULL]",
        "NULL, [1.0, NULL]",
        "'a', [1.00001, NULL]",
        "'a', [1.0, 'nan'::double]",
        "'a', [1.0]",
    ],
)
def test_assert_matches_sql_detects_mismatch(spark, empty, stated):
    result_df = frame(spark, "name string, list array<double>", [("a", [1.0, None])])
    sql = f"SELECT a::varchar AS name, b::double[] AS list FROM (VALUES ({stated})) AS one (a, b)"
    with pytest.raises(AssertionError):
        assert_matches_sql(result_df, empty, sql)
