"""End-to-end tests for the CLI commands, from input files to output files."""

from __future__ import annotations

import csv
import json
import shlex

import pytest

from monthwise.cli import main
from monthwise.operators.predictions import FORECAST_KEY
from monthwise.streaming.forecasts import ScorerFileJob
from tests.helpers import (
    read_json_lines,
    read_sorted_lines,
    collect_sorted_rows,
    write_lines,
)

TIMELINE_ARGS = "--cutoff 2019-12 --horizon 2 --context 24"


@pytest.fixture
def run(spark, capsys, tmp_path, tiny):
    """Return a CLI runner that expands @ to the temp directory and % to the data directory."""

    def run_command(line):
        args = shlex.split(line)
        main([arg.replace("@", str(tmp_path)).replace("%", tiny) for arg in args])
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


@pytest.fixture
def supplier_files(tmp_path):
    """Write a wide-format CSV and a holiday calendar, and return their CLI arguments.

    The CSV has two ZIP codes whose values increase by 100 a month from 2018-01 to 2020-02.
    """
    months = [f"{2018 + i // 12}-{i % 12 + 1:02d}-28" for i in range(26)]
    values = [str(90_000 + 100 * i) for i in range(26)]
    write_lines(
        tmp_path / "releases" / "2020-03-19" / "wide.csv",
        ",".join(["RegionID", "State", "RegionName", "City", *months]),
        ",".join(["1", "AA", "501", '"Birch, Old"', *values]),
        ",".join(["2", "AA", "90210", "Alder", "NA", *values[1:]]),
    )
    write_lines(tmp_path / "holidays.csv", "date,holiday_name", "2020-01-01,Feast")
    return "--wide @/releases/2020-03-19/wide.csv --holidays @/holidays.csv"


def read_forecast_rows(comparison_dir):
    """Return the comparison CSV rows that contain a forecast."""
    return [
        row
        for row in csv.reader(read_sorted_lines(comparison_dir))
        if row[-1] not in ("", "predicted")
    ]


def test_pipeline_stages_read_upstream_output(run, supplier_files, tmp_path):
    assert run(f"prepare-panel {supplier_files} --output @")["months"] == 26
    run(
        f"build-aligned-datasets --panel @/panel --holidays @/holidays.csv --output @ {TIMELINE_ARGS}"
    )
    assert run(f"score --records @ --output @/baseline {TIMELINE_ARGS}")["records"] == 2
    prediction_args = "--predictions @/baseline/predictions --suffix .json"
    report = run(
        f"compare {prediction_args} --panel @/panel --output @/compared --files 1 {TIMELINE_ARGS}"
    )
    assert report["prediction_records"] == 2
    first_row, *other_rows = read_forecast_rows(report["comparison"])
    assert (
        "|".join(first_row)
        == "00501|Birch, Old|AA|2020-01|92400.0|1|2020-01-01|92400.0"
    )
    assert len(other_rows) == 3

    train_report = run(
        f"train --records @ --output @/ridge --set memory=6 {TIMELINE_ARGS}"
    )
    assert train_report["test_rmse"] < train_report["test_naive_rmse"]
    tune_report = run(
        f"tune --records @ --output @/tuned --ranges memory=2:9 --trials 2 {TIMELINE_ARGS}"
    )
    assert 2 <= tune_report["best"]["settings"]["memory"] <= 9
    run("score --records @ --model @/tuned/model --output @/learned")
    assert {
        record["zip"] for record in read_json_lines(tmp_path / "learned/predictions")
    } == {"00501", "90210"}


def test_run_all_runs_pipeline_and_skips_unchanged_stages(
    run, supplier_files, tmp_path
):
    command = f"run-all {supplier_files} --output @/all {TIMELINE_ARGS}"
    report = run(command)
    assert (report["test_pairs"], report["test_rmse"]) == (4, 0)
    assert len(read_forecast_rows(report["comparison"])) == 4
    assert run(command)["stages_run"] == []
    wide_path = tmp_path / "releases" / "2020-03-19" / "wide.csv"
    wide_path.write_text(wide_path.read_text().replace("92500", "92502"))
    assert run(command)["test_rmse"] == pytest.approx(2**0.5)
    assert run(f"{command} --horizon 1")["test_pairs"] == 2


def test_ingests_and_merges_release_directory(run, supplier_files):
    ingest_report = run("ingest-releases --releases @/releases --output @/cells")
    assert ingest_report["releases"] == {
        "2020-03-19": {"lines": 2, "rejected_lines": 0}
    }
    merge_report = run("merge-releases --releases @/releases --output @/merged")
    assert merge_report["merged_releases"] == ["2020-03-19"]


def test_build_datasets_accepts_custom_column_names(run, tmp_path):
    write_lines(
        tmp_path / "sales.csv",
        "shop,period,net.sales",
        "07,2019-12,1.5",
        "07,2020-01,2",
    )
    column_args = (
        "--series shop --time period --target net.sales --categories --features"
    )
    run(
        f"build-datasets --panel @/sales.csv {column_args} --cutoff 2019-12-31 --output @"
    )
    assert read_json_lines(tmp_path / "train") == [
        {
            "shop": "07",
            "start": "2019-12",
            "target": [1.5],
            "cat": [],
            "dynamic_feat": [],
        }
    ]


def test_parses_mixed_date_formats_in_month_headers_and_holidays(spark, run, tmp_path):
    header = "Code,2016-01,2017-01-31,2/28/2017,201703,2/30/2017,Town"
    write_lines(tmp_path / "wide.csv", header, "00501,1,2,3,4,5,Alder")
    write_lines(
        tmp_path / "days.csv", "date,holiday_name", "2/1/2017,Feast", "soon,Fair"
    )
    input_args = "--wide @/wide.csv --holidays @/days.csv --wide-key Code"
    report = run(f"repair-wide-panel {input_args} --output @/repaired")
    assert report["ignored_columns"] == ["2/30/2017", "town"]
    assert report["unreadable_calendar_dates"] == 1
    assert collect_sorted_rows(
        spark.read.parquet(report["panel"]).drop("zip", "source_rows")
    ) == [
        ("2016-01", 1, 0, 0),
        ("2017-01", 2, 0, 1),
        ("2017-02", 3, 1, 1),
        ("2017-03", 4, 0, 1),
    ]
    report = run(
        f"prepare-panel {input_args} --labels Town --spellings yyyy-M M/d/yyyy --output @/long"
    )
    assert (report["months"], len(report["ignored_columns"])) == (2, 3)


def test_repair_panel_accepts_custom_column_names(spark, run, supplier_files, tmp_path):
    csv_lines = ["00501,2020-01,1", " 501,2020/1,9", "501,20200229,5", "501,20190229,7"]
    write_lines(tmp_path / "sales.csv", "shop,period,net.sales", *csv_lines)
    column_args = "--series shop --time period --target net.sales"
    report = run(
        f"repair-panel --panel @/sales.csv --holidays @/holidays.csv {column_args} --output @"
    )
    repaired_df = spark.read.parquet(report["panel"])
    assert repaired_df.columns[:3] == ["shop", "period", "net.sales"]
    assert collect_sorted_rows(repaired_df) == [
        ("00501", "2020-01", 1, 1, 2, 1),
        ("00501", "2020-02", 5, 0, 1, 1),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        ("501", "20190229", 7)
    ]


def test_loads_records_with_quoted_numbers_per_channel(spark, run, tmp_path):
    valid_line = '{"zip":"01","target":["1.0",2,"2.5E5",null,"NaN"],"dynamic_feat":[["3"],null,[]]}'
    # Deliberately malformed lines, mapped to their expected quarantine reasons.
    invalid_lines = {
        '{"zip":"02","target":[1': "no_json_object",
        "[1]": "no_json_object",
        "null": "no_json_object",
        "{} {}": "no_json_object",
        '{"target":5}': "wrong_shape",
        '{"target":["pending"]}': "bad_number",
        '{"target":["1,2"]}': "bad_number",
        '{"dynamic_feat":[["1d"]]}': "bad_number",
        '{"cat":["x"]}': "bad_number",
    }
    write_lines(tmp_path / "in" / "train" / "a.json", valid_line, *invalid_lines)
    write_lines(tmp_path / "in" / "test" / "a.json", "{}", "{}")
    report = run("load-records --records @/in --channels train test --output @/out")
    assert report["channels"]["train"] == {
        "loaded": 1,
        "quarantined": len(invalid_lines),
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert dict(collect_sorted_rows(quarantine_df, "line", "reason")) == invalid_lines

    write_lines(
        tmp_path / "in" / "test" / "a.json", '{"zip":"03","target":[],"cat":[1,2]}'
    )
    run("load-records --records @/in --channels test --output @/out")
    records_df = spark.read.parquet(report["records"])
    assert collect_sorted_rows(records_df, "zip", "target", "cat", "dynamic_feat") == [
        ("01", [1, 2, 250_000, None, None], None, [[3], None, []]),
        ("03", [], [1, 2], None),
    ]
    with pytest.raises(Exception, match="no_json_object: .*a.json, line 2"):
        run("score --records @/in --channels train --output @/scored")


def test_encode_panel_uses_saved_index(spark, run):
    index_report = run("build-index --panel %/zip_months.parquet --output @")
    report = run("encode-panel --panel %/zip_months.parquet --index @/index --output @")
    (max_city_index,) = (
        spark.read.parquet(report["encoded"]).selectExpr("max(city_index)").first()
    )
    assert max_city_index == index_report["labels"]["city"]


@pytest.mark.parametrize(
    "line",
    [
        "validate-panel --panel %/zip_months.parquet",
        "build-future-records --panel %/zip_months.parquet --holidays %/holidays.parquet",
        "build-event-series --events %/events.parquet --key user_id --time ts --target value",
        "upsert-panel --panel %/zip_months.parquet --updates %/value_updates.parquet",
        "refresh-records --panel %/zip_months.parquet --updates %/value_updates.parquet",
        "publish-forecasts --forecasts %/trial_forecasts.parquet --trial-table %/tuning_trials.*",
        "refresh-forecasts --panel %/zip_months.parquet --updates %/value_updates.parquet "
        "--holidays %/holidays.parquet --set half_life=12 --trials 1",
        "stream-intake --feed %/value_updates.* --holidays %/holidays.parquet",
        "stream-monitor --feed %/value_updates.*",
        "stream-latest --feed %/value_updates.*",
        "stream-forecasts --feed %/value_updates.*",
        "stream-errors --feed %/value_updates.* --forecasts %/trial_forecasts.parquet",
        "stream-alerts --feed %/value_updates.* --forecasts %/trial_forecasts.parquet",
        "query backtest_rmse --data %",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_output_and_prints_report(run, tmp_path, line):
    report = run(f"{line} --output @/output")
    assert report and report.get("rows") != 0
    assert any(tmp_path.glob("output/**/part-*"))


def test_stream_predictions_ingests_scorer_files_incrementally(spark, run, tmp_path):
    def make_prediction_line(*medians):
        return json.dumps(
            {FORECAST_KEY: {"quantiles": {"0.5": medians}}, "zip": "00501"}
        )

    command = "stream-predictions --feed @/scored --output @/dated"
    write_lines(tmp_path / "scored" / "a.json.out", make_prediction_line(1, 2, 3))
    assert run(command)["rows"] == 3
    write_lines(
        tmp_path / "scored" / "b.json.out",
        make_prediction_line(4, 5),
        "",
        make_prediction_line(6.5),
    )
    write_lines(tmp_path / "scored" / "c.json.out.tmp", make_prediction_line(7))
    run(command)
    job = ScorerFileJob(spark, f"{tmp_path}/dated")
    assert collect_sorted_rows(job.result(), "zip", "predicted", "line_no") == [
        ("00501", 6.5, 3)
    ]
    assert collect_sorted_rows(job.quarantine.read(), "line_no", "reason") == [
        (2, "malformed")
    ]


def test_query_prints_results_when_output_is_omitted(run):
    assert "validation" in run("query split_report --data %")
