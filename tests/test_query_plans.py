"""Tests for physical plan properties that only matter at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from monthwise.core.frames import join_large
from monthwise.core.skew import TASK_ROWS_SETTING
from monthwise.operators.baseline import score_records
from monthwise.operators.geography import rank_in_city
from monthwise.operators.series import build_monthly_series, get_series_labels
from monthwise.queries import catalog
from monthwise.sources.tables import read_table
from tests.helpers import frame, make_panel_rows, session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, name):
    """Count the plan nodes with the given name."""
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


def test_scan_pushes_down_month_filters_and_prunes_columns(spark, tiny, plan_of):
    plan = plan_of(catalog()["linear_trend_forecast"](spark, tiny))
    assert (
        "GreaterThanOrEqual(year_month,2005-12), LessThanOrEqual(year_month,2017-12)"
        in plan
    )
    assert (
        "ReadSchema: struct<zip:string,year_month:string,median_value:double>" in plan
    )


def test_series_are_partially_aggregated_before_first_shuffle(spark, tiny, plan_of):
    plan = plan_of(build_monthly_series(read_table(spark, tiny, "zip_months")))
    before_shuffle = re.split(r"\(\d+\) Exchange", plan)[0]
    assert "partial_max" in before_shuffle and "collect_list" not in before_shuffle
    assert count_plan_nodes(plan, "Exchange") == 2


def test_series_label_join_needs_no_broadcast_or_extra_shuffle(spark, tiny, plan_of):
    panel = read_table(spark, tiny, "zip_months")
    plan = plan_of(
        join_large(
            build_monthly_series(panel), get_series_labels(panel, ["state"]), "zip"
        )
    )
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "BroadcastExchange"),
    ) == (4, 0)


def test_series_and_labels_share_a_single_scan(spark, tiny, plan_of):
    plan = plan_of(
        build_monthly_series(
            read_table(spark, tiny, "zip_months"), labels=["state", "city"]
        )
    )
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 2)


def test_large_forecast_to_actuals_join_scans_all_months_only_once(
    spark, tiny, plan_of, large_data_plans
):
    plan = plan_of(catalog()["join_forecasts_to_actuals"](spark, tiny))
    assert (
        count_plan_nodes(plan, "Scan parquet")
        - plan.count("GreaterThanOrEqual(year_month,2018-01)")
        == 1
    )


def test_score_records_does_not_shuffle(spark, tiny, plan_of):
    assert not count_plan_nodes(
        plan_of(score_records(read_table(spark, tiny, "series_records"))), "Exchange"
    )


@pytest.mark.parametrize(
    "name",
    [
        "backtest_parameter_grid",
        "backtest_rmse",
        "best_season_per_series",
        "geography_rollup",
        "holiday_effect",
        "profile_wide_columns",
        "rolling_origin_backtest",
        "seasonal_decomposition",
        "split_report",
    ],
)
def test_query_uses_single_scan_without_joins_windows_or_python_udfs(
    spark, tiny, plan_of, name
):
    plan = plan_of(catalog()[name](spark, tiny))
    assert count_plan_nodes(plan, "Scan parquet") == 1
    assert not re.search("Join|Cartesian|Window|Python", plan)


def test_rank_in_city_bounds_rows_per_task(spark):
    rows_by_zip = (
        make_panel_rows(str(i), "2010-01", [i % 2 + 1.0] * 12, str(i // 2))
        for i in range(2000)
    )
    panel = frame(spark, "zip_months", [row for rows in rows_by_zip for row in rows])
    with session_settings(spark, {TASK_ROWS_SETTING: "1000"}):
        ranked = (
            rank_in_city(panel).withColumn("task", F.spark_partition_id()).toPandas()
        )
    assert (
        len(ranked) == 24_000 and (ranked.value_rank == 3 - ranked.median_value).all()
    )
    assert ranked.task.value_counts().max() < 2000
