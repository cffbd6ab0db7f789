"""Tests for trained forecasters: numerical correctness, holdout accuracy and tuning."""

from __future__ import annotations

import json
import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from monthwise import Timeline
from monthwise.models.batches import coalesce_shards
from monthwise.operators.predictions import explode_quantiles
from monthwise.plans.scoring import score_with_model
from monthwise.plans.training import train_forecaster
from monthwise.sources.files import read_lines
from monthwise.sources.tables import read_table
from tests.helpers import connect_duckdb, frame, collect_sorted_rows

HOLDOUT_SQL = """
WITH latest AS (
    SELECT * FROM series_records WHERE zip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zip, channel ORDER BY record_id DESC) = 1),
steps AS (
    SELECT a.zip, unnest(range(1, 37)) AS step, len(a.target) AS n, b.target AS later,
        [x FOR x IN a.target IF isfinite(x) AND x > 0][-1] AS naive
    FROM latest a LEFT JOIN latest b ON b.zip = a.zip AND b.channel = 'test'
    WHERE a.channel = 'train')
SELECT zip, step, naive, if(isfinite(later[n + step]), later[n + step], NULL) AS actual
FROM steps WHERE naive IS NOT NULL
"""

HAS_CONTEXT = (
    "exists(slice(reverse(target), 1, 145), x -> x > 0 AND x < double('inf')) IS TRUE"
)
STEADY_GROWTH_SERIES = (1000 * 1.01 ** np.arange(100)).tolist()

parametrize_model_families = pytest.mark.parametrize(
    ("family", "settings"), [("ridge", {}), ("neural", {"epochs": 2})]
)


def validate_and_join_actuals(forecast_df, data_dir):
    """Assert the forecast is complete with valid quantiles, and return the steps with actuals."""
    holdout = connect_duckdb(data_dir).sql(HOLDOUT_SQL).df()
    joined = forecast_df.toPandas().merge(
        holdout, "outer", on=["zip", "step"], validate="1:1"
    )
    assert len(joined) == len(holdout)
    assert (
        (joined.p10 >= 0)
        & joined.p50.between(joined.p10, joined.p90)
        & (joined.p90 < np.inf)
    ).all()
    return joined.dropna()


@pytest.mark.parametrize(
    ("family", "data_dir"),
    [("ridge", "small"), ("ridge", "medium"), ("neural", "small")],
    indirect=["data_dir"],
)
def test_forecasts_beat_naive_baseline_with_expected_coverage(
    spark, output, family, data_dir
):
    result = train_forecaster(
        read_table(spark, data_dir, "series_records"), output, family
    )
    holdout = validate_and_join_actuals(result.rows, data_dir)
    errors = holdout.p50 - holdout.actual
    assert errors.abs().median() < 0.6 * (holdout.naive - holdout.actual).abs().median()
    assert 0.6 < holdout.actual.between(holdout.p10, holdout.p90).mean() < 0.97
    assert result.report["test_pairs"] == len(holdout)
    assert result.report["test_rmse"] == pytest.approx((errors**2).mean() ** 0.5)


@parametrize_model_families
def test_non_training_channels_do_not_leak_into_forecast(
    spark, tiny, output, family, settings
):
    records = read_table(spark, tiny, "series_records")
    perturbed_target = (
        "if(channel = 'train', target, transform(target, value -> 3 * value)) AS target"
    )
    original_forecast, perturbed_forecast = (
        collect_sorted_rows(train_forecaster(df, output, family, settings).rows)
        for df in (records, records.selectExpr("* EXCEPT (target)", perturbed_target))
    )
    assert original_forecast == perturbed_forecast


@parametrize_model_families
def test_forecast_ignores_history_before_context_window(
    spark, tiny, output, family, settings
):
    timeline = Timeline(horizon=5, context=20)
    records = read_table(spark, tiny, "series_records")
    model = train_forecaster(records, output, family, settings, timeline).report[
        "model"
    ]
    context_values = (1000 * 1.01 ** np.arange(20)).tolist()
    rows = [
        (i, "1", "batch", "2000-01", [i + 1.0] * 9 + context_values, [0, 0], None)
        for i in (0, 1)
    ]
    result = score_with_model(
        frame(spark, "series_records", rows), model, f"{output}/scored"
    )
    first_p50, second_p50 = (row.p50 for row in result.rows.collect())
    assert len(first_p50) == 5 and first_p50 == pytest.approx(second_p50)


def test_ridge_extrapolates_steady_growth_despite_spike_or_gap(spark, output):
    targets = enumerate(
        [
            STEADY_GROWTH_SERIES,
            [*STEADY_GROWTH_SERIES[:-1], 9e9],
            [*STEADY_GROWTH_SERIES[:-2], None, None],
        ]
    )
    rows = [
        (i, str(i), "train", "2000-01", target, None, None) for i, target in targets
    ]
    forecast_df = train_forecaster(frame(spark, "series_records", rows), output).rows
    medians = [row.p50 for row in forecast_df.where("step = 5").collect()]
    assert medians == pytest.approx([1000 * 1.01**104] * 3, rel=1e-3)


def train_and_forecast(
    spark, output, family, settings, training_series, scoring_series
):
    """Train on one list of (target, cat, features) tuples and return forecasts for another."""

    def make_records(series):
        rows = [
            (i, str(i), "train", "2000-01", *entry) for i, entry in enumerate(series)
        ]
        return frame(spark, "series_records", rows)

    model = train_forecaster(
        make_records(training_series), output, family, settings
    ).report["model"]
    return sorted(
        score_with_model(
            make_records(scoring_series), model, f"{output}/scored"
        ).rows.collect()
    )


@parametrize_model_families
def test_trailing_gaps_extrapolate_median_and_widen_interval(
    spark, output, family, settings
):
    noise = np.exp(np.random.default_rng(0).normal(0, 0.002, (20, 100)).cumsum(axis=1))
    training_series = [
        ((row * STEADY_GROWTH_SERIES).tolist(), None, None) for row in noise * 100
    ]
    steady_values = [100 * value for value in STEADY_GROWTH_SERIES]
    scoring_series = [
        (steady_values + [None] * gap_length, None, None) for gap_length in (0, 40, 145)
    ]
    complete, with_gap, no_context = train_and_forecast(
        spark, output, family, settings, training_series, scoring_series
    )
    assert with_gap.p50 == pytest.approx(1e5 * 1.01 ** np.arange(140, 176), rel=0.05)
    assert with_gap.p50 == sorted(set(with_gap.p50))
    assert with_gap.p90[0] / with_gap.p10[0] - 1 > 3 * (
        complete.p90[0] / complete.p10[0] - 1
    )
    assert no_context.p50 is None


def test_series_ending_before_context_window_share_pooled_forecast(spark, output):
    targets = enumerate(
        [STEADY_GROWTH_SERIES, [5.0] + [None] * 145, [9e6] + [None] * 145]
    )
    rows = [
        (i, str(i), "train", "2000-01", target, None, None) for i, target in targets
    ]
    forecast_df = train_forecaster(frame(spark, "series_records", rows), output).rows
    assert set(
        collect_sorted_rows(forecast_df.where("zip > '0'"), "p10", "p50", "p90")
    ) == {(5, STEADY_GROWTH_SERIES[-1], 9e6)}


def test_each_category_code_and_dynamic_feature_has_distinct_effect(spark, output):
    zeros, alternating = [0.0] * 136, [0.0, 9.0] * 68
    training_series = [
        (STEADY_GROWTH_SERIES, [0, 0, 0], [zeros, alternating]),
        (STEADY_GROWTH_SERIES[::-1], [0, 1024, 7], [zeros, zeros]),
    ]
    category_codes = [[0, 0, 0], [0, 1024, 0], [0, 0, 7], [0, -1, 0], [0, 1023, 0]]
    scoring_series = [
        (STEADY_GROWTH_SERIES, cat, [zeros, zeros]) for cat in category_codes
    ] + training_series[:1]
    forecasts = train_and_forecast(
        spark, output, "neural", {"epochs": 8}, training_series, scoring_series
    )
    medians = [tuple(row.p50) for row in forecasts]
    assert medians[3] == medians[4] and len(set(medians)) == 5


def make_series_with_unique_categories(spark, count, num_shards):
    """Build short `model_inputs` series with varying growth rates and unique category codes."""
    return spark.range(count, numPartitions=num_shards).selectExpr(
        "0 AS start",
        "transform(sequence(1, 6), month -> 1e5 * pow(1 + id % 7 / 1e3, month * month)) AS target",
        "array(int(id)) AS cat",
        "array(array(1d)) AS dynamic_feat",
    )


@pytest.mark.parametrize("share", [1, 5, 6, 7])
def test_coalesce_shards_limits_shards_per_core(spark, share):
    cores = spark.sparkContext.defaultParallelism
    num_shards = (share - 1) * cores + 1
    coalesced_df = coalesce_shards(spark.range(num_shards, numPartitions=num_shards))
    shard_ids, partition_ids = zip(
        *coalesced_df.select("shard", F.spark_partition_id()).collect()
    )
    assert shard_ids == tuple(range(num_shards))
    assert (
        np.bincount(partition_ids).max() * math.ceil(len(set(partition_ids)) / cores)
        == share
    )
