"""Tests that compare the statistical models with single-machine brute-force results."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from monthwise.core.skew import checkpoint_and_measure
from monthwise.functions.months import format_month, parse_month
from monthwise.models import neighbours
from monthwise.models.autoregression import fit_pooled_growth
from monthwise.models.batches import FAN_IN, tree_sum
from monthwise.models.clusters import cluster_markets
from monthwise.models.imputation import impute
from monthwise.plans.summaries import fit_state_index
from monthwise.queries import quality
from monthwise.queries.common_sql import KEYED_CTE, OBSERVED_CTE
from monthwise.sources.tables import read_table
from tests.helpers import connect_duckdb, frame, make_panel_rows, collect_sorted_rows

CUTOFF = parse_month("2017-12")
parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["small", "awkward"], indirect=True
)


def load_observations(data_dir, positive=False):
    """Return observations as {zip: {month: value}}, optionally keeping only positive values."""
    series = defaultdict(dict)
    for zip_code, month, value in (
        connect_duckdb(data_dir).sql(f"WITH {OBSERVED_CTE} FROM observed").fetchall()
    ):
        if value > 0 or not positive:
            series[zip_code][month] = value
    return series


def month_of(date):
    return date.year * 12 + date.month - 1


def smooth(values, alpha, beta):
    level = values[1]
    trend = values[1] - values[0]
    sse = 0.0
    for value in values[2:]:
        error = value - level - trend
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        sse += error**2
    return sse, level, trend


@pytest.mark.parametrize(
    "growth", [[0.01], [0.01, 0.03]], ids=["constant", "alternating"]
)
def test_pooled_autoregression_returns_null_coefficients_for_collinear_inputs(
    spark, growth
):
    values = 1000 * np.exp(np.cumsum(growth * 40))
    fit = fit_pooled_growth(
        frame(spark, "zip_months", make_panel_rows("00001", "2000-01", values))
    )
    assert set(collect_sorted_rows(fit, "coefficient", "cases")) == {
        (None, len(values) - 13)
    }


def test_state_index_links_overlapping_zips_and_is_null_for_disconnected_months(
    spark, output
):
    rows = make_panel_rows("a", "2017-11", [10.0, 20.0]) + make_panel_rows(
        "b", "2017-10", [100.0, 400.0]
    )
    rows += make_panel_rows("c", "2017-08", [5.0, 6.0]) + make_panel_rows(
        "d", "2017-11", [1.0], state="BB"
    )
    fit = fit_state_index(frame(spark, "zip_months", rows), output)
    index_values = [
        row.index_value for row in fit.rows.orderBy("state", "month_of").collect()
    ]
    assert index_values == pytest.approx([None, None, 12.5, 50, 100, None])
    assert fit.report["converged"]


@pytest.mark.parametrize(("zips", "shapes"), [(1, 1), (20, 1), (3, 3), (20, 4)])
def test_one_cluster_per_shape_when_fewer_shapes_than_clusters(spark, zips, shapes):
    rates = [1.01, 0.98, 1.0, 1.02]
    series = (1000 * rates[i % shapes] ** np.arange(145) for i in range(zips))
    rows = [
        row
        for i, values in enumerate(series)
        for row in make_panel_rows(str(i), "2005-12", values)
    ]
    assignments = cluster_markets(frame(spark, "zip_months", rows)).collect()
    assert len({row.cluster_no for row in assignments}) == shapes
    assert [row.distance for row in assignments] == pytest.approx([0] * zips)


def check_neighbours_and_get_recall(neighbours_df, series):
    """Validate neighbour similarities and ranks, and return recall against the exact top five."""
    window = range(CUTOFF - 36, CUTOFF + 1)
    diffs = {
        zip_code: np.diff([values_by_month[month] for month in window])
        for zip_code, values_by_month in series.items()
        if all(month in values_by_month for month in window)
    }
    index_by_zip = {
        zip_code: i for i, zip_code in enumerate(z for z in diffs if np.ptp(diffs[z]))
    }
    correlations = np.corrcoef([diffs[zip_code] for zip_code in index_by_zip])
    np.fill_diagonal(correlations, -np.inf)
    k = min(5, len(index_by_zip) - 1)
    kth_similarity = np.sort(correlations, axis=1)[:, -k]
    neighbours_by_zip = defaultdict(list)
    hits = 0
    for row in neighbours_df.orderBy("place").collect():
        assert row.similarity == pytest.approx(
            correlations[index_by_zip[row.zip], index_by_zip[row.neighbour_zip]],
            abs=1e-9,
        )
        neighbours_by_zip[row.zip].append((-row.similarity, row.neighbour_zip))
        assert row.place == len(neighbours_by_zip[row.zip]) <= 5
        hits += row.similarity >= kth_similarity[index_by_zip[row.zip]] - 1e-9
    assert all(
        entries == sorted(set(entries)) for entries in neighbours_by_zip.values()
    )
    return hits / (k * len(index_by_zip))


def test_neighbour_comparisons_grow_subquadratically(spark):
    comparison_counts = []
    for size in (2500, 10_000):
        noise = np.random.default_rng(0).normal(size=(size, 12))
        unit_vectors = noise / np.linalg.norm(noise, axis=1, keepdims=True)
        df = frame(
            spark,
            "zip string, target array<double>",
            zip(map(str, range(size)), unit_vectors),
        )
        result = neighbours.find_nearest_neighbours(
            checkpoint_and_measure(df), count=5, recall=0.87
        )
        kth_similarity = np.sort(unit_vectors[:1000] @ unit_vectors.T, axis=1)[:, -6]
        matches = result.matches.filter(
            "int(zip) < 1000 AND zip != neighbour_zip"
        ).collect()
        assert (
            sum(
                row.similarity >= kth_similarity[int(row.zip)] - 1e-9 for row in matches
            )
            >= 0.8 * 5000
        )
        comparison_counts.append(result.compared)
    assert comparison_counts[1] < 6.5 * comparison_counts[0]


def test_shuffles_per_vector_do_not_grow_with_dataset_size(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELLS", 8)
    original_search_cells = neighbours._search_cells
    passes_by_size = {}

    def spy_search_cells(vectors, centre, probe_range, count):
        passes_by_size[vectors.rows] = probe_range.stop
        return original_search_cells(vectors, centre, probe_range, count)

    monkeypatch.setattr(neighbours, "_search_cells", spy_search_cells)
    for size in (500, 8000):
        noise = np.random.default_rng(0).normal(size=(size, 12))
        unit_vectors = noise / np.linalg.norm(noise, axis=1, keepdims=True)
        df = frame(
            spark,
            "zip string, target array<double>",
            zip(map(str, range(size)), unit_vectors),
        )
        result = neighbours.find_nearest_neighbours(
            checkpoint_and_measure(df), count=5, recall=0.87
        )
        kth_similarity = np.sort(unit_vectors[:500] @ unit_vectors.T, axis=1)[:, -6]
        matches = result.matches.filter(
            "int(zip) < 500 AND zip != neighbour_zip"
        ).collect()
        assert (
            sum(
                row.similarity >= kth_similarity[int(row.zip)] - 1e-9 for row in matches
            )
            >= 0.85 * 2500
        )
    assert passes_by_size[8000] <= passes_by_size[500]


def test_similar_series_distinguishes_members_of_dense_cluster(spark):
    walks = np.random.default_rng(0).normal(size=(600, 37)).cumsum(axis=1)
    walks[:300] = 10_000 * walks[0] + walks[:300]
    series = {
        f"{i:05d}": dict(enumerate(walk, CUTOFF - 36)) for i, walk in enumerate(walks)
    }
    rows = [
        row
        for zip_code in series
        for row in make_panel_rows(zip_code, "2014-12", series[zip_code].values())
    ]
    neighbours_df = neighbours.find_similar_series(frame(spark, "zip_months", rows))
    assert check_neighbours_and_get_recall(neighbours_df, series) >= 0.8


def test_similar_series_handles_duplicate_shapes_and_small_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 40)
    walks = (
        np.random.default_rng(0)
        .integers(-50, 50, (150, 37))
        .cumsum(axis=1)
        .astype(float)
    )
    walks[:50] = walks[0] * np.arange(1, 51)[:, None]
    series = {
        f"{i:05d}": dict(enumerate(walk, CUTOFF - 36)) for i, walk in enumerate(walks)
    }
    rows = [
        row
        for zip_code in series
        for row in make_panel_rows(zip_code, "2014-12", series[zip_code].values())
    ]
    neighbours_df = neighbours.find_similar_series(
        frame(spark, "zip_months", rows), recall=1
    )
    assert check_neighbours_and_get_recall(neighbours_df, series) == 1


@pytest.mark.parametrize("zips", [2, 9])
def test_similar_series_handles_all_identical_series(spark, zips):
    values = (np.arange(37.0) ** 2).tolist()
    series = {str(i): dict(enumerate(values, CUTOFF - 36)) for i in range(zips)}
    rows = [
        row
        for zip_code in series
        for row in make_panel_rows(zip_code, "2014-12", values)
    ]
    neighbours_df = neighbours.find_similar_series(frame(spark, "zip_months", rows))
    assert check_neighbours_and_get_recall(neighbours_df, series) == 1


def test_imputation_recovers_masked_early_years(spark, small):
    series = load_observations(small, positive=True)
    eligible_zips = sorted(
        zip_code
        for zip_code, values_by_month in series.items()
        if len(values_by_month) >= 181
    )
    start_by_zip = {
        zip_code: sorted(series[zip_code])[60] for zip_code in eligible_zips[::10]
    }
    start_rows = [
        (zip_code, format_month(month)) for zip_code, month in start_by_zip.items()
    ]
    starts_df = frame(spark, "zip string, kept_from string", start_rows)
    panel = read_table(spark, small, "zip_months").join(starts_df, "zip", "left")
    imputed_df = impute(panel.filter("kept_from IS NULL OR year_month >= kept_from"))
    errors = [
        (
            abs(row.filled / actual - 1),
            abs(series[row.zip][start_by_zip[row.zip]] / actual - 1),
        )
        for row in imputed_df.join(starts_df, "zip")
        .filter("observed IS NULL")
        .collect()
        if (actual := series[row.zip].get(month_of(row.month_of)))
    ]
    model_error, backfill_error = np.median(errors, axis=0)
    assert len(errors) == 60 * len(start_by_zip) and model_error < 0.5 * backfill_error


@parametrize_datasets
def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(f"""WITH {KEYED_CTE}
        SELECT (if(grouping(state) = 0, 'state', 'country'), state, year_month), list(median_value)
        FROM keyed WHERE isfinite(median_value) GROUP BY year_month, ROLLUP (state)""")
    values_by_group = dict(groups.fetchall())
    estimates = quality.approx_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = np.sort(values_by_group[row[:3]])
        assert row.row_count == len(values) and row.p10 <= row.p50 <= row.p90
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1
            )


@pytest.mark.parametrize("data_dir", ["medium", "awkward"], indirect=True)
def test_approx_distinct_series_is_within_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(f"""WITH {KEYED_CTE}
        SELECT (['state_year', 'state', 'year', 'all'][grouping(state, k // 12) + 1],
                state, k // 12),
            (count(*), count(DISTINCT zip))
        FROM keyed WHERE isfinite(median_value) GROUP BY CUBE (state, k // 12)""")
    exact_counts = dict(groups.fetchall())
    estimates = quality.approx_distinct_series(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[3:] == (
            exact_counts[row[:3]][0],
            pytest.approx(exact_counts[row[:3]][1], rel=0.03),
        )


def test_tree_sum_handles_more_partitions_than_fan_in(spark):
    def compute_partial_sums(batches):
        for batch in batches:
            yield np.array([len(batch), batch["id"].to_numpy().sum()])

    df = spark.range(1000, numPartitions=FAN_IN + 5)
    assert tree_sum(df, compute_partial_sums, 2).tolist() == [1000, 499_500]
