"""Tests for batch job outputs, reports, reruns and failure recovery."""

from __future__ import annotations

import datetime
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from monthwise import Timeline
from monthwise.operators.predictions import FORECAST_KEY
from monthwise.operators.releases import explode_merged_panel
from monthwise.plans import (
    datasets,
    end_to_end,
    maintenance,
    preparation,
    releases,
    scoring,
)
from monthwise.queries import preparation as preparation_queries
from monthwise.queries import scoring as scoring_queries
from monthwise.queries import trials, updates
from monthwise.sources.files import read_panel_csv
from monthwise.sources.tables import read_table, read_tables
from tests.helpers import (
    assert_matches_sql,
    frame,
    read_json_lines,
    make_panel_rows,
    collect_sorted_rows,
    stop_at_load,
)


def read_quarantine_reasons(spark, quarantine_dir):
    """Return the distinct rejection reasons in a quarantine directory."""
    quarantine_df = spark.read.parquet(quarantine_dir, recursiveFileLookup=True)
    return {row.reason for row in quarantine_df.collect()}


def test_written_panel_matches_returned_rows(spark, awkward, output):
    wide_df, holidays = read_tables(spark, awkward, "region_values", "holidays")
    result = preparation.prepare_panel(wide_df, holidays, output, files=2)
    written_df = read_panel_csv(spark, result.report["panel"], multiline=True)
    assert collect_sorted_rows(written_df) == collect_sorted_rows(result.rows)
    assert len(written_df.inputFiles()) == 2
    assert (
        json.loads(Path(output, "report.json").read_text())["unreadable_calendar_dates"]
        == 7
    )


def test_validation_accounts_for_every_row_and_overwrites_output(
    spark, awkward, output
):
    panel = read_table(spark, awkward, "zip_months")
    preparation.validate_panel(panel.limit(50), output)
    report = preparation.validate_panel(panel, output).report
    clean_df, quarantine_df = (
        spark.read.parquet(report[name]) for name in ("clean", "quarantine")
    )
    exploded_df = quarantine_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    combined_df = clean_df.union(exploded_df.select(*panel.columns))
    assert (
        combined_df.count() == panel.count() and combined_df.exceptAll(panel).isEmpty()
    )
    assert clean_df.count() == clean_df.select("zip", "year_month").distinct().count()


def test_build_packed_datasets_writes_channels_and_reports_input_stats(spark, output):
    rows = make_panel_rows("1", "2017-11", [1.0, 2.0, 6.0]) + make_panel_rows(
        "1", "2017-11", [3.0]
    )
    rows += [
        (None, "Alder", "AA", "2017-11", 1.0, 1),
        ("1", "Alder", "AA", "2017/11", 1.0, 1),
    ]
    report = datasets.build_packed_datasets(
        frame(spark, "zip_months", rows), output
    ).report
    record = {
        "zip": "1",
        "start": "2017-11",
        "cat": [0, 0],
        "dynamic_feat": [[0, 1, 2]],
    }
    assert read_json_lines(f"{output}/batch") == [{**record, "target": [3, 2]}]
    assert read_json_lines(f"{output}/test") == [{**record, "target": [3, 2, 6]}]
    assert read_json_lines(f"{output}/train") == [
        {**record, "target": [3, 2], "dynamic_feat": [[0, 1]]}
    ]
    assert (report["unusable_rows"], report["repeated_rows"]) == (2, 1)
    means = {name: split["mean_target"] for name, split in report["splits"].items()}
    assert means == {"train": 2, "validation": 6, "full": 3}


def test_verify_alignment_rejects_wrong_feature_length(spark):
    schema = "target array<double>, dynamic_feat array<array<double>>"
    records = frame(spark, schema, [([1.0], [[0.0]])])
    assert datasets.verify_alignment({"train": records}) == {"train": 1}
    with pytest.raises(ValueError, match="1 records have features of the wrong length"):
        datasets.verify_alignment({"train": records, "batch": records})


@pytest.mark.parametrize(
    ("last_day", "covers"), [("2023-01-01", False), ("2023-02-01", True)]
)
def test_future_records_report_whether_calendar_covers_horizon(
    spark, output, last_day, covers
):
    panel = frame(
        spark, "zip_months", make_panel_rows("1", "2020-01", [1.0, 2.0, None])
    )
    holidays = frame(spark, "holidays", [(last_day, "Feast")])
    report = datasets.build_future_records(panel, holidays, output).report
    assert (report["horizon_ends"], report["calendar_covers_horizon"]) == (
        "2023-02",
        covers,
    )
    assert [
        record["forecast_start"] for record in read_json_lines(report["batch"])
    ] == ["2020-03"]


def test_scores_are_written_as_prediction_records(spark, output):
    targets = [list(map(float, range(13))), []]
    rows = [
        (i, str(i), "batch", "2016-12", target, None, None)
        for i, target in enumerate(targets)
    ]
    records = frame(spark, "series_records", rows)
    report = scoring.score_with_baseline(records, output, Timeline(horizon=2)).report
    assert read_json_lines(report["predictions"]) == [
        {
            FORECAST_KEY: {"quantiles": dict.fromkeys(["0.1", "0.5", "0.9"], forecast)},
            "zip": zip_code,
        }
        for zip_code, forecast in [("0", [13, 14]), ("1", [None, None])]
    ]
    assert report["unscored"] == 1
    assert collect_sorted_rows(spark.read.parquet(f"{output}/unscored")) == [(1, "1")]


def test_compare_with_actuals_quarantines_invalid_lines(spark, awkward, output):
    lines, panel = read_tables(spark, awkward, "forecast_lines", "zip_months")
    result = scoring.compare_with_actuals(lines, panel, output)
    assert (
        result.report["prediction_records"] + result.report["unusable_lines"]
        == lines.count()
    )
    expected_reasons = {
        "not_output_file",
        "malformed",
        "no_zip",
        "no_median",
        "empty_median",
    }
    assert read_quarantine_reasons(spark, f"{output}/quarantine") == expected_reasons
    written_df = read_panel_csv(spark, result.report["comparison"], multiline=True)
    assert (written_df.columns, written_df.count()) == (
        result.rows.columns,
        result.rows.count(),
    )


def make_release_file(spark, day, *lines):
    """Build a DataFrame of CSV lines for one file released on the given day of January 2021."""
    numbered_lines = enumerate(["RegionName,City,State,2020-12-31", *lines], 1)
    rows = [
        (f"{day}.csv", line_number, datetime.date(2021, 1, day), line)
        for line_number, line in numbered_lines
    ]
    return frame(spark, "region_csv_lines", rows)


def test_reingesting_release_overwrites_only_that_release(spark, output):
    lines = make_release_file(spark, 1, "1,A,AA,10", "cut").union(
        make_release_file(spark, 2, "1,A,AA,20", "1,A,AA,x")
    )
    releases.ingest_releases(lines, output)
    assert read_quarantine_reasons(spark, f"{output}/quarantine") == {
        "wrong_field_count",
        "bad_number",
    }
    result = releases.ingest_releases(make_release_file(spark, 2, "2,A,AA,30"), output)
    assert collect_sorted_rows(result.rows, "zip", "median_value") == [
        ("00001", 10.0),
        ("00002", 30.0),
    ]
    assert read_quarantine_reasons(spark, f"{output}/quarantine") == {
        "wrong_field_count"
    }


def test_releases_merge_out_of_order_and_resume_after_failure(spark, awkward, output):
    lines = read_table(spark, awkward, "region_csv_lines")
    releases.merge_releases(lines.filter("release_date = '2021-03-05'"), output)
    with stop_at_load("panel", 2):
        releases.merge_releases(lines, output)
    resumed = releases.merge_releases(lines, output)
    assert resumed.report["merged_releases"] == ["2021-02-05", "2021-04-05"]
    assert releases.merge_releases(lines, output).report["merged_releases"] == []
    merged_df = explode_merged_panel(releases.merged_panel_table(spark, output).read())
    assert_matches_sql(merged_df, awkward, preparation_queries.MERGE_WIDE_RELEASES_SQL)
    assert "broken_quoting" in read_quarantine_reasons(spark, f"{output}/skipped")


def test_late_or_corrected_release_file_is_merged(spark, output):
    def merge(lines):
        result = releases.merge_releases(lines, output)
        return len(result.report["merged_releases"]), collect_sorted_rows(
            result.rows, "zip", "median_value"
        )

    initial_file = make_release_file(spark, 1, "1,A,AA,10", "cut")
    late_file = make_release_file(spark, 1, "1,A,AA,7", "2,A,AA,20").withColumn(
        "file_name", F.lit("late.csv")
    )
    merge(initial_file)
    assert (
        merge(late_file)
        == merge(initial_file.union(late_file))
        == (1, [("00001", 10), ("00002", 20)])
    )
    assert merge(late_file.union(initial_file))[0] == 0
    assert merge(make_release_file(spark, 1, "1,A,AA,5")) == (
        1,
        [("00001", 7), ("00002", 20)],
    )


def test_upsert_handles_out_of_order_updates_failure_and_replay(spark, awkward, output):
    panel, feed = read_tables(spark, awkward, "zip_months", "value_updates")
    maintenance.upsert_panel(
        panel, feed.filter("published_at > '2020-01-01'"), output, batches=1
    )
    with stop_at_load("panel", 2):
        maintenance.upsert_panel(panel, feed, output, batches=4)
    result = maintenance.upsert_panel(panel, feed, output, batches=2)
    assert_matches_sql(result.rows, awkward, updates.UPSERT_PANEL_UPDATES_SQL)
    assert read_quarantine_reasons(spark, f"{output}/quarantine") == {
        "no_zip",
        "bad_month",
        "bad_value",
    }


def test_incremental_refresh_matches_full_rebuild_regardless_of_order(
    spark, awkward, output
):
    panel, feed = read_tables(spark, awkward, "zip_months", "value_updates")
    for predicate in ("update_id > 2000", "update_id <= 2000", "update_id > 1000"):
        result = maintenance.refresh_records(panel, feed.filter(predicate), output)
    assert_matches_sql(result.rows, awkward, updates.REFRESH_SERIES_TARGETS_SQL)


def test_refresh_rewrites_only_updated_zips(spark, awkward, output):
    panel, feed = read_tables(spark, awkward, "zip_months", "value_updates")
    maintenance.refresh_records(panel, feed.filter("zip = '701'"), output)
    last_load = max(Path(output, "records").glob("[0-9]*"))
    assert collect_sorted_rows(spark.read.parquet(str(last_load)), "zip") == [("701",)]


def test_publish_forecasts_is_order_independent_and_idempotent(spark, awkward, output):
    forecasts, tuning_trials = read_tables(
        spark, awkward, "trial_forecasts", "tuning_trials"
    )
    for predicate in ("trial_id < 2", "trial_id >= 2", "trial_id = 3"):
        result = maintenance.publish_forecasts(
            forecasts.filter(predicate), tuning_trials, output, loads=1
        )
    assert_matches_sql(result.rows, awkward, trials.PUBLISH_LATEST_FORECASTS_SQL)
    assert read_quarantine_reasons(spark, f"{output}/quarantine") == {
        "no_zip",
        "trial_not_completed",
        "wrong_length",
        "missing_element",
        "crossed_quantiles",
    }


def test_pipeline_resumes_from_first_incomplete_stage(
    spark, awkward, output, monkeypatch
):
    def run_pipeline():
        inputs = read_tables(spark, awkward, "region_values", "holidays")
        return end_to_end.run_all_stages(*inputs, output)

    def fail_stage(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(end_to_end, "score_with_baseline", fail_stage)
        run_pipeline()
    assert run_pipeline().report["stages_run"] == ["scored", "compared"]
    assert run_pipeline().report["stages_run"] == []

    max(Path(output, "scored", "predictions").glob("part-*")).write_text("cut")
    repaired = run_pipeline()
    assert repaired.report["stages_run"] == ["scored", "compared"]
    assert_matches_sql(
        repaired.rows, awkward, scoring_queries.RUN_FORECAST_END_TO_END_SQL
    )
    (rmse,) = repaired.rows.selectExpr("sqrt(avg(pow(predicted - actual, 2)))").first()
    assert repaired.report["test_rmse"] == pytest.approx(rmse)
