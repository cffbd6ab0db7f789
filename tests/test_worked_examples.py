"""Tests against hand-computed results: ties, gaps, non-positive actuals and quantile crossing."""

from __future__ import annotations

import datetime
import math
from datetime import date

import numpy as np
import pytest
from pytest import approx

from monthwise.operators import (
    accuracy,
    gaps,
    geography,
    hierarchy,
    intervals,
    predictions,
    trends,
)
from monthwise.settings import COMPLETED, STOPPED
from tests.helpers import NAN, frame, make_panel_rows, collect_sorted_rows


def make_panel(spark, *series_specs):
    return frame(
        spark,
        "zip_months",
        [row for spec in series_specs for row in make_panel_rows(*spec)],
    )


@pytest.fixture
def scored(spark):
    """Return forecasts and actuals for trial 1.

    The errors are 2, 3 and -2 for zip a and 4 for zip b. The first forecast for a is superseded.
    """
    panel = make_panel(
        spark,
        ("a", "2016-11", [3.0, 12.0, *[None] * 10, 5.0, 8.0, 10.0, 0.0, None, -5.0]),
        ("b", "2018-01", [20.0, 7.0], "Birch"),
    )
    medians = [
        ("a", [99.0] * 4),
        ("a", [12.0, 3.0, 1.0, -7.0]),
        ("b", [24.0, NAN]),
        ("c", [1.0]),
    ]
    rows = [
        (i, 1, zip_code, None, values, None)
        for i, (zip_code, values) in enumerate(medians)
    ]
    return frame(spark, "trial_forecasts", rows), panel


def test_errors_by_step_exclude_non_positive_actuals_from_mape(scored):
    assert collect_sorted_rows(accuracy.compute_errors_by_step(*scored)) == [
        (1, 1, 2, 3, 3, approx(math.sqrt(10)), approx(0.2)),
        (1, 2, 1, 3, 3, 3, None),
        (1, 4, 1, -2, 2, 2, None),
    ]


def test_errors_by_geography_average_over_observations_not_zips(scored):
    errors_df = accuracy.compute_errors_by_geography(*scored)
    assert collect_sorted_rows(
        errors_df, "geo_level", "city", "zips", "pairs", "rmse", "mae"
    ) == [
        ("city", "Alder", 1, 3, approx(math.sqrt(17 / 3)), approx(7 / 3)),
        ("city", "Birch", 1, 1, 4, 4),
        ("country", None, 2, 4, approx(math.sqrt(33 / 4)), 11 / 4),
        ("state", None, 2, 4, approx(math.sqrt(33 / 4)), 11 / 4),
    ]


def test_scaled_errors_are_null_without_history(scored):
    # Zip a has year-over-year changes of 2 and -4, and its last historical value is 8.
    assert collect_sorted_rows(accuracy.compute_scaled_errors(*scored)) == [
        (1, "a", 3, approx(7 / 3), approx(7 / 9), approx(23 / 3)),
        (1, "b", 1, 4, None, None),
    ]


def test_worst_series_include_month_with_largest_error(scored):
    assert collect_sorted_rows(accuracy.find_worst_series(*scored)) == [
        (1, 1, "a", 17, approx(17 / 33), date(2018, 2, 1), 0, 3),
        (1, 2, "b", 16, approx(16 / 33), date(2018, 1, 1), 20, 24),
    ]


def test_rank_trials_breaks_ties_by_id_and_leaves_incomplete_trials_unranked(spark):
    runs = {
        5: (COMPLETED, 13.0),
        4: (COMPLETED, 7.0),
        3: (STOPPED, 10.0),
        2: (COMPLETED, NAN),
    }
    started_at = datetime.datetime(2020, 1, 1)
    trials = [
        (trial_id, "", status, 0.1, 1, 1, 1, started_at, None, None)
        for trial_id, (status, _) in runs.items()
    ]
    forecasts = [
        (trial_id, trial_id, "a", None, [median], None)
        for trial_id, (_, median) in runs.items()
    ]
    ranked_df = accuracy.rank_trials(
        frame(spark, "tuning_trials", trials),
        frame(spark, "trial_forecasts", forecasts),
        make_panel(spark, ("a", "2018-01", [10.0])),
    )
    assert collect_sorted_rows(
        ranked_df, "trial_id", "rmse", "trial_rank", "is_best"
    ) == [
        (2, None, None, False),
        (3, 0, None, False),
        (4, 3, 1, True),
        (5, 3, 2, False),
    ]


def test_crossed_quantiles_are_scored_as_is_but_excluded_from_calibration(spark):
    panel = make_panel(spark, ("a", "2018-01", [10.0, -10.0, 0.0, 20.0, 10.0]))
    lower = [8.0, -6.0, 5.0, 10.0, 9.0]
    upper = [10.0, -2.0, -5.0, 16.0, 13.0]
    forecasts_df = frame(spark, "trial_forecasts", [(1, 1, "a", lower, None, upper)])
    assert collect_sorted_rows(
        intervals.compute_quantile_scores(forecasts_df, panel)
    ) == [
        (1, "p10", 5, approx(2 * (0.1 * 13 + 0.9 * 9) / 50), 2 / 5),
        (1, "p90", 5, approx(2 * (0.9 * 9 + 0.1 * 11) / 50), 3 / 5),
    ]
    # The first two months need interval scale factors of 1 and 3; the last two need 7/3 and 1/2.
    calibrated_df = intervals.calibrate_intervals(forecasts_df, panel, fit_months=3)
    assert collect_sorted_rows(calibrated_df) == [(1, 2, 3, 2, 0.5, 1)]


def test_growth_is_null_across_gaps_and_ignores_non_positive_values(spark):
    values = [100.0, 110.0, 0.0, 120.0, -1.0, *[None] * 7, 150.0]
    assert collect_sorted_rows(
        trends.compute_growth(make_panel(spark, ("a", "2000-01", values))).drop("zip")
    ) == [
        (date(2000, 1, 1), 100, None, None, 100, 1),
        (date(2000, 2, 1), 110, approx(0.1), None, 105, 2),
        (date(2000, 4, 1), 120, None, None, 110, 3),
        (date(2001, 1, 1), 150, None, 0.5, approx(380 / 3), 3),
    ]


def test_purely_seasonal_series_has_flat_trend_and_unit_remainder(spark):
    annual_cycle = [120.0, 80.0] + [100.0] * 10
    components = sorted(
        trends.decompose(
            make_panel(spark, ("a", "2000-03", annual_cycle * 2))
        ).collect()
    )
    assert [row.trend for row in components] == [None] * 6 + [100] * 12 + [None] * 6
    assert [100 * row.seasonal for row in components] == approx(annual_cycle * 2)
    assert [row.remainder for row in components[6:18]] == approx([1] * 12)


def test_growth_by_holiday_count(spark):
    panel = make_panel(spark, ("a", "2017-08", [1.0, 2.0, 2.0, 1.0, 8.0, 99.0]))
    assert collect_sorted_rows(trends.compute_growth_by_holidays(panel)) == [
        ("AA", 0, 1, approx(-math.log(2)), None),
        ("AA", 1, 2, approx(2 * math.log(2)), approx(math.sqrt(2) * math.log(2))),
        ("AA", 2, 1, 0, None),
    ]


def test_tied_zips_share_rank_and_city_median_interpolates_for_even_count(spark):
    values = {"a": 9.0, "b": 9.0, "c": 0.0, "d": -2.0, "e": NAN}
    panel = make_panel(
        spark, *((zip_code, "2000-01", [value]) for zip_code, value in values.items())
    )
    assert collect_sorted_rows(geography.aggregate_by_city(panel))[0][3:] == (
        4,
        -2,
        4.5,
        4,
        9,
    )
    ranks = collect_sorted_rows(
        geography.rank_in_city(panel), "zip", "value_rank", "ratio_to_mean"
    )
    assert ranks == [("a", 1, 2.25), ("b", 1, 2.25), ("c", 3, 0), ("d", 4, -0.5)]


def test_aggregate_by_area_deduplicates_regions_and_groups_metros_across_states(spark):
    rows = [
        (1, "AA", "M", "X", 2.0),
        (1, "AA", "M", "X", 4.0),
        (2, "BB", "M", "X", 8.0),
    ]
    schema = "regionid int, state string, metro string, countyname string, m_2000_01_31 double"
    result_df = geography.aggregate_by_area(frame(spark, schema, rows))
    assert collect_sorted_rows(
        result_df.filter("geo_level != 'state'"), "geo_level", "regions", "mean_value"
    ) == [
        ("country", 2, 6),
        ("county", 1, 4),
        ("county", 1, 8),
        ("metro", 2, 6),
    ]


def test_gap_across_year_boundary_is_detected_and_filled(spark):
    panel = make_panel(spark, ("a", "2000-10", [None, 3.0, None, NAN, -3.0, 0.0, None]))
    (gap,) = collect_sorted_rows(gaps.find_gaps(panel))
    assert gap == ("a", date(2000, 12, 1), date(2001, 1, 1), 2, 3, -3)
    filled = [row[2:] for row in sorted(gaps.fill_gaps(panel).collect())]
    assert filled == [
        (True, 3, 3),
        (False, 3, 1),
        (False, 3, -1),
        (True, -3, -3),
        (True, 0, 0),
    ]


def test_detect_spikes_flags_values_above_double_or_below_half_the_median(spark):
    values = [10.0, 20.0, 10.0, 21.0, 10.0, 5.0, 10.0, 0.0, 10.0]
    panel = make_panel(
        spark, ("a", "2000-01", values), ("few", "2000-01", [1.0, 1.0, 1.0, 9.0])
    )
    assert collect_sorted_rows(gaps.detect_spikes(panel)) == [
        ("a", date(2000, 4, 1), 21, 10, 8),
        ("a", date(2000, 8, 1), 0, 10, 7),
    ]


def test_json_line_with_duplicate_keys_is_not_malformed(spark):
    forecast = f'"{predictions.FORECAST_KEY}":{{"quantiles":{{"0.5":{[1.5] * 36}}}}}'
    valid_line = f'{{"note":1,"note":2,"zip":"01",{forecast}}}'
    # All lines except the first are intentionally malformed.
    texts = [
        valid_line,
        f"{valid_line} x",
        valid_line[:-1],
        f"[{valid_line}]",
        valid_line.replace('"', "'"),
    ]
    lines_df = frame(
        spark, "forecast_lines", [("a.json.out", *line) for line in enumerate(texts)]
    )
    assert collect_sorted_rows(
        predictions.audit_files(lines_df), "complete", "malformed"
    ) == [(1, 4)]
    assert predictions.explode_quantiles(lines_df).count() == 36


def test_reconciled_forecasts_match_weighted_least_squares_solution(spark):
    locations = [("Alder", "AA")] * 3 + [
        ("Birch", "AA"),
        ("Alder", "BB"),
        ("Alder", "BB"),
    ]
    random_walks = (
        np.random.default_rng(0).normal(0, 9, (6, 40)).cumsum(axis=1).tolist()
    )
    series_specs = [
        (str(i), "2014-09", random_walks[i], *location)
        for i, location in enumerate(locations)
    ]
    short_series = "short", "2017-06", [1.0] * 7
    forecast_df = hierarchy.reconcile(make_panel(spark, *series_specs, short_series))
    nodes = forecast_df.filter("month_of = '2019-05-01'").collect()

    def contains_zip(node, zip_code, city, state):
        label_pairs = (node.zip, zip_code), (node.city, city), (node.state, state)
        return all(
            node_label in (None, zip_label) for node_label, zip_label in label_pairs
        )

    membership = np.array(
        [
            [contains_zip(node, spec[0], *spec[3:]) for spec in series_specs]
            for node in nodes
        ]
    )
    zip_counts = membership.sum(axis=1)
    assert len(nodes) == 12 and [node.zips for node in nodes] == zip_counts.tolist()
    avg_matrix = membership / zip_counts[:, None]
    sqrt_weights = np.sqrt(zip_counts)
    solution = np.linalg.lstsq(
        avg_matrix * sqrt_weights[:, None], sqrt_weights * [node.base for node in nodes]
    )[0]
    assert [node.reconciled for node in nodes] == approx(avg_matrix @ solution)
