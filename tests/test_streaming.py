"""Tests that streaming jobs match batch results regardless of micro-batching and restarts."""

from __future__ import annotations

import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from monthwise.queries import streams
from monthwise.sources.tables import read_table, table_path
from monthwise.streaming.errors import ForecastErrors
from monthwise.streaming.feed import read_feed, replay_table
from monthwise.streaming.forecasts import IntervalAlerts, ScorerOutput
from monthwise.streaming.intake import FeedMonitor, UpdateIntake
from monthwise.streaming.series import LatestValues, RollingForecast
from tests.helpers import (
    assert_matches_sql,
    connect_duckdb,
    frame,
    collect_sorted_rows,
    stop_at_load,
)

# (job class, required static tables, table whose load is interrupted, SQL for the expected result)
JOBS = [
    (UpdateIntake, ["holidays"], "quarantine", streams.STREAM_INGEST_UPDATES_SQL),
    (FeedMonitor, [], "windows", streams.STREAM_FEED_MONITOR_SQL),
    (LatestValues, [], "series", streams.STREAM_LATEST_VALUES_SQL),
    (RollingForecast, [], "series", streams.STREAM_ROLLING_FORECAST_SQL),
    (ForecastErrors, ["trial_forecasts"], "actuals", streams.STREAM_FORECAST_ERROR_SQL),
    (
        IntervalAlerts,
        ["trial_forecasts"],
        "alerts",
        streams.STREAM_INTERVAL_BREACHES_SQL,
    ),
    (ScorerOutput, [], "forecasts", streams.STREAM_FORECAST_FILES_SQL),
]


@pytest.mark.parametrize(
    ("job", "static", "table", "sql"), JOBS, ids=[case[0].__name__ for case in JOBS]
)
def test_job_processes_exactly_once_despite_failures_before_and_after_write(
    spark, awkward, tmp_path, job, static, table, sql
):
    feed = "forecast_lines" if job is ScorerOutput else "value_updates"
    rows = pq.read_table(table_path(awkward, feed))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    static_dfs = (read_table(spark, awkward, name) for name in static)
    create_job = partial(job, spark, str(tmp_path / "output"), *static_dfs)

    def run_job():
        return create_job().catch_up(
            read_feed(spark, str(landing_dir), feed, files_per_batch=1)
        )

    pq.write_table(rows[:40], landing_dir / "a.parquet")
    run_job()
    pq.write_table(rows[40:-9], landing_dir / "b.parquet")
    with stop_at_load(table, 1):
        run_job()
    with stop_at_load(table, 1, written=True):
        run_job()
    pq.write_table(rows[-9:], landing_dir / "c.parquet")
    assert_matches_sql(run_job(), awkward, sql)


def test_every_update_is_either_accepted_or_quarantined_once(spark, awkward, output):
    job = UpdateIntake(spark, output, read_table(spark, awkward, "holidays"))
    query = job.start(replay_table(spark, awkward, "value_updates", batches=4))
    query.awaitTermination()
    stored_ids = [
        row.update_id
        for t in (job.accepted, job.quarantine)
        for row in t.read().collect()
    ]
    expected = (
        connect_duckdb(awkward)
        .sql("SELECT DISTINCT update_id FROM value_updates")
        .fetchall()
    )
    assert sorted(stored_ids) == sorted(update_id for (update_id,) in expected)
    assert len(query.recentProgress) == 4


def test_superseded_and_retracted_values_do_not_affect_error_metrics(spark, output):
    def make_updates(*records):
        published_at = datetime.datetime(2018, 3, 1)
        rows = [
            (n, zip_code, "", "", month, v, published_at, published_at)
            for n, zip_code, month, v in records
        ]
        return frame(spark, "value_updates", rows)

    forecasts = [
        (i, 7, zip_code, None, [100.0, 100.0], None) for i, zip_code in enumerate("ab")
    ]
    job = ForecastErrors(spark, output, frame(spark, "trial_forecasts", forecasts))
    job.apply(
        make_updates((1, "a", "2018-01", 103.0), (2, "b", "2018-01", 1e18)), "first"
    )
    job.apply(
        make_updates((3, "b", "2018-01", 97.0), (4, "b", "2018-02", 5.0)), "second"
    )
    job.apply(
        make_updates((5, "b", "2018-02", None), (2, "b", "2018-01", 1e18)), "third"
    )
    assert collect_sorted_rows(job.result()) == [(7, "2018-01", 2, 3.0, 3.0)]
