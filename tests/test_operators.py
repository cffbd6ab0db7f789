"""Tests for operators, using custom settings and inputs small enough to verify by hand."""

from __future__ import annotations

import datetime
import json

import pytest

from monthwise import Timeline
from monthwise.core.skew import checkpoint_and_measure
from monthwise.operators import (
    backtest,
    baseline,
    datasets,
    predictions,
    reshape,
    series,
)
from monthwise.operators.profiling import summarize_panel
from monthwise.sources.tables import read_table
from tests.helpers import NAN, frame, make_panel_rows, collect_sorted_rows

SHORT_TIMELINE = Timeline("2020-03", horizon=2, context=3)


@pytest.fixture
def holidays(spark):
    rows = [
        ("2020-01-01", "Feast"),
        ("2020-01-01", "Feast"),
        ("2020-02-02", None),
        (None, "Lost"),
    ]
    return frame(spark, "holidays", [*rows, ("2020-04-01", "Fair")])


@pytest.fixture
def wide(spark):
    label_schema = "regionname string, city string, state string"
    month_schema = "m_2020_01_31 int, m_2020_02_29 double"
    rows = [("501", "A", "AA", None, 2.5), ("", "B", "", 7, NAN)]
    return frame(spark, f"{label_schema}, {month_schema}", rows)


def test_to_long_panel_keeps_null_values_and_counts_named_holidays(wide, holidays):
    assert collect_sorted_rows(
        reshape.to_long_panel(wide, holidays).drop("city", "state")
    ) == [
        ("00000", "2020-01", 7.0, 2),
        ("00000", "2020-02", None, None),
        ("00501", "2020-01", None, None),
        ("00501", "2020-02", 2.5, 0),
    ]
    unmasked_df = reshape.to_long_panel(wide, holidays, null_with_target=False)
    assert collect_sorted_rows(unmasked_df, "cnt_holidays") == [(0,), (0,), (2,), (2,)]


def test_to_long_panel_requires_label_and_month_columns(wide, holidays):
    with pytest.raises(ValueError, match="city, state"):
        reshape.to_long_panel(wide.drop("city", "state"), holidays)
    with pytest.raises(ValueError, match="no month columns"):
        reshape.to_long_panel(wide.select("regionname", "city", "state"), holidays)


@pytest.fixture
def gappy(spark):
    rows = make_panel_rows("1", "2019-12", [None, 9.0, None, 10.0, 2.0, None])
    return frame(
        spark, "zip_months", rows + make_panel_rows("blank", "2020-01", [None])
    )


def test_training_split_ends_with_cutoff_month(spark):
    months = ["2017-12", "2018-01", "2017-13", None]
    panel = frame(
        spark, "zip string, year_month string", [("1", month) for month in months]
    )
    splits = {
        name: collect_sorted_rows(df) for name, df in datasets.split_rows(panel).items()
    }
    december = ("1", "2017-12")
    january = ("1", "2018-01")
    assert splits == {
        "train": [december],
        "validation": [january],
        "full": [december, january],
    }


def collect_rows_by_channel(channels):
    return {
        name: collect_sorted_rows(records, "zip", "start", "target", "dynamic_feat")
        for name, records in channels.items()
    }


def test_packed_datasets_skip_missing_months(gappy):
    summary = summarize_panel(gappy, ["state", "city"], SHORT_TIMELINE)
    empty_record = ("blank", "2020-01", [], [[]])
    assert collect_rows_by_channel(
        datasets.create_packed_datasets(gappy, summary, timeline=SHORT_TIMELINE)
    ) == {
        "train": [("1", "2019-12", [9, 10], [[1, 0]]), empty_record],
        "test": [("1", "2019-12", [9, 10, 2], [[1, 0, 1]]), empty_record],
        "batch": [("1", "2019-12", [9, 10], [[1, 0, 1]]), empty_record],
    }


def test_aligned_datasets_fill_missing_months_with_null(gappy, holidays):
    assert collect_rows_by_channel(
        datasets.create_aligned_datasets(gappy, holidays, SHORT_TIMELINE)
    ) == {
        "train": [("1", "2020-01", [9, None, 10], [[2, 0, 0]])],
        "test": [("1", "2020-01", [9, None, 10, 2, None], [[2, 0, 0, 1, 0]])],
        "batch": [("1", "2020-01", [9, None, 10], [[2, 0, 0, 1, 0]])],
    }


def test_event_aggregation_supports_configurable_cadence_and_column_names(spark):
    daily_values = [(1, 1.0), (7, 2.0), (15, 4.0), (16, NAN)]
    rows = [("a", datetime.date(2024, 1, day), value) for day, value in daily_values]
    events = frame(spark, "`shop.id` string, day date, `net sales` double", rows)
    result_df = datasets.aggregate_events_to_series(
        events, ["shop.id"], "day", "net sales", "week", ["shop.id"]
    )
    assert collect_sorted_rows(result_df) == [
        ("a", datetime.date(2024, 1, 1), [3.0, None, 4.0], [0])
    ]
    with pytest.raises(ValueError, match="cadence"):
        datasets.aggregate_events_to_series(
            events, ["shop.id"], "day", "net sales", "fortnight"
        )


def test_baseline_repeats_season_and_ignores_months_after_cutoff(spark):
    history = [0.0, 100.0, 101.0, 103.0, 107.0]
    for future_values in ([], [110.0, 110.0]):
        panel = frame(
            spark,
            "zip_months",
            make_panel_rows("1", "2019-11", history + future_values),
        )
        forecast_df = baseline.seasonal_forecast(panel, SHORT_TIMELINE, season=1)
        assert (
            collect_sorted_rows(forecast_df, "p10", "p50", "p90")
            == [(108, 109, 111)] * 2
        )
    scores = backtest.compute_rmse_by_series(panel, SHORT_TIMELINE, season=1)
    assert collect_sorted_rows(scores) == [
        ("all", None, 2, 1.0),
        ("series", "1", 2, 1.0),
    ]


def test_grid_search_finds_true_season_and_prefers_shorter_context(spark):
    panel = frame(
        spark, "zip_months", make_panel_rows("1", "2019-01", [1.0, 5.0, 2.0] * 8)
    )
    result_df = backtest.grid_search(panel, [1, 3, 6], [2, 4], SHORT_TIMELINE)
    assert collect_sorted_rows(result_df.filter("is_best")) == [(3, 2, 2, 0.0, True)]


def test_predictions_map_to_months_by_position_without_rounding(spark):
    def make_json_line(zip_code, medians):
        return json.dumps(
            {predictions.FORECAST_KEY: {"quantiles": {"0.5": medians}}, "zip": zip_code}
        )

    json_lines = [
        make_json_line("01", [1.5]),
        make_json_line("01", [2.5, None, 9]),
        make_json_line("1", [7, 7]),
    ]
    lines_df = frame(
        spark, "forecast_lines", [("a.json.out", 1, line) for line in json_lines]
    )
    medians = checkpoint_and_measure(
        predictions.filter_valid_lines(predictions.parse_medians(lines_df))
    )
    panel = frame(spark, "zip_months", make_panel_rows("01", "2020-03", [1.0] * 4))
    result_df = predictions.attach_predictions(panel, medians, SHORT_TIMELINE)
    assert collect_sorted_rows(result_df, "year_month", "predicted") == [
        ("2020-03", None),
        ("2020-04", 1.5),
        ("2020-04", 2.5),
        ("2020-05", None),
        ("2020-06", None),
    ]
