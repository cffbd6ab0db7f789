"""The commands. Each opens its inputs, runs one job and returns the job's report."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame

from monthwise.cli.options import (
    CELL_OPTIONS,
    PANEL_OPTIONS,
    SEARCH_OPTIONS,
    SPEC_OPTIONS,
    STREAM_OPTIONS,
    TIMELINE_OPTIONS,
    Inputs,
)
from monthwise.functions.spellings import COMMON_DATE_FORMATS, HEADER_DATE_FORMATS
from monthwise.operators.categories import CategoryIndex
from monthwise.operators.datasets import encode_rows, aggregate_events_to_series
from monthwise.operators.predictions import OUTPUT_SUFFIX
from monthwise.plans import (
    datasets,
    end_to_end,
    maintenance,
    preparation,
    refresh,
    releases,
    repair,
    scoring,
    summaries,
    training,
    tuning,
)
from monthwise.plans.records import import_records
from monthwise.queries import catalog
from monthwise.settings import CHANNELS, Timeline, WideSpec
from monthwise.sources.sinks import write_json_lines, write_parquet
from monthwise.streaming.errors import ForecastErrors
from monthwise.streaming.feed import read_feed, read_line_feed
from monthwise.streaming.forecasts import IntervalAlerts, ScorerFileJob
from monthwise.streaming.intake import FeedMonitor, UpdateIntake
from monthwise.streaming.job import StreamJob
from monthwise.streaming.series import LatestValues, RollingForecast

Report = dict[str, Any]
Command = Callable[[Inputs, Namespace], Report | None]

COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def register_command(*options: str) -> Callable[[Command], Command]:
    """Offer a function, under its name with hyphens, as a command that takes these options."""

    def register(run: Command) -> Command:
        COMMANDS[run.__name__.replace("_", "-")] = run, options
        return run

    return register


@register_command("--wide", "--holidays", "--output", "--restart", *TIMELINE_OPTIONS)
def run_all(inputs: Inputs, options: Namespace) -> Report:
    """Run or resume all stages, from the wide file to baseline forecasts beside actuals."""
    return end_to_end.run_all_stages(
        inputs.wide(),
        inputs.holidays(),
        options.output,
        inputs.timeline(),
        not options.restart,
    ).report


@register_command(
    "--wide",
    "--holidays",
    "--output",
    "--files",
    "--wide-key",
    "--labels",
    "--spellings",
)
def prepare_panel(inputs: Inputs, options: Namespace) -> Report:
    """Turn a wide file into the long monthly panel with holiday counts."""
    spellings = tuple(options.spellings or HEADER_DATE_FORMATS)
    spec = WideSpec(options.wide_key, tuple(options.labels), spellings)
    wide = inputs.wide(spec)
    holidays = inputs.holidays()
    return preparation.prepare_panel(
        wide, holidays, options.output, options.files, spec
    ).report


@register_command(
    *PANEL_OPTIONS,
    "--holidays",
    "--output",
    "--series",
    "--time",
    "--target",
    "--spellings",
)
def repair_panel(inputs: Inputs, options: Namespace) -> Report:
    """Store a long panel with its zips and months put right."""
    spec = inputs.spec()
    spellings = options.spellings or COMMON_DATE_FORMATS
    panel = inputs.panel(spec)
    return repair.repair_panel(
        panel, inputs.holidays(), options.output, spec, spellings
    ).report


@register_command("--wide", "--holidays", "--output", "--wide-key", "--spellings")
def repair_wide_panel(inputs: Inputs, options: Namespace) -> Report:
    """Store as a long panel a wide file whose month headers mix several spellings."""
    spec = WideSpec(
        options.wide_key, (), tuple(options.spellings or COMMON_DATE_FORMATS)
    )
    wide = inputs.wide(spec)
    holidays = inputs.holidays()
    return repair.repair_wide_panel(
        wide, holidays, options.output, spec.key, spec.spellings
    ).report


@register_command("--records", "--channels", "--output")
def load_records(inputs: Inputs, options: Namespace) -> Report:
    """Load JSON-lines records, with bare or quoted numbers, into a table."""
    channels = options.channels or CHANNELS
    return import_records(
        inputs.spark, options.records, options.output, channels
    ).report


@register_command("--releases", "--output")
def ingest_releases(inputs: Inputs, options: Namespace) -> Report:
    """Check wide CSV releases line by line and store their cells by release."""
    return releases.ingest_releases(inputs.release_lines(), options.output).report


@register_command("--releases", "--output")
def merge_releases(inputs: Inputs, options: Namespace) -> Report:
    """Merge wide CSV releases into one panel in which the newest wins."""
    return releases.merge_releases(inputs.release_lines(), options.output).report


@register_command(*PANEL_OPTIONS, "--output")
def validate_panel(inputs: Inputs, options: Namespace) -> Report:
    """Store the panel's clean rows and quarantine the others."""
    return preparation.validate_panel(inputs.panel(), options.output).report


@register_command(*PANEL_OPTIONS, "--output", *TIMELINE_OPTIONS)
def build_index(inputs: Inputs, options: Namespace) -> Report:
    """Fit and save the frequency index of states and cities."""
    return summaries.build_category_index(
        inputs.panel(), options.output, inputs.timeline()
    ).report


@register_command(
    *PANEL_OPTIONS, "--index?", "--output", *SPEC_OPTIONS, *TIMELINE_OPTIONS
)
def encode_panel(inputs: Inputs, options: Namespace) -> Report:
    """Store the panel's rows with their split, series start and category codes."""
    index = CategoryIndex.load(inputs.spark, options.index) if options.index else None
    rows = encode_rows(
        inputs.panel(inputs.spec()), inputs.timeline(), index, inputs.spec()
    )
    return {"encoded": write_parquet(rows, options.output, "encoded")}


@register_command(
    *PANEL_OPTIONS, "--output", "--files", *SPEC_OPTIONS, *TIMELINE_OPTIONS
)
def build_datasets(inputs: Inputs, options: Namespace) -> Report:
    """Write train, test and batch records whose lists skip missing months."""
    spec = inputs.spec()
    return datasets.build_packed_datasets(
        inputs.panel(spec), options.output, spec, inputs.timeline(), options.files
    ).report


@register_command(
    *PANEL_OPTIONS,
    "--holidays",
    "--output",
    "--files",
    *CELL_OPTIONS,
    *TIMELINE_OPTIONS,
)
def build_aligned_datasets(inputs: Inputs, options: Namespace) -> Report:
    """Write train, test and batch records in which list position equals month."""
    spec, holidays = inputs.spec(), inputs.holidays()
    return datasets.build_aligned_datasets(
        inputs.panel(spec),
        holidays,
        options.output,
        inputs.timeline(),
        options.files,
        spec,
    ).report


@register_command(
    *PANEL_OPTIONS, "--holidays", "--output", "--files", *TIMELINE_OPTIONS
)
def build_future_records(inputs: Inputs, options: Namespace) -> Report:
    """Write batch records for forecasting beyond the end of the data."""
    return datasets.build_future_records(
        inputs.panel(),
        inputs.holidays(),
        options.output,
        inputs.timeline(),
        options.files,
    ).report


@register_command(
    "--events",
    "--key",
    "--time",
    "--target",
    "--cadence",
    "--encode",
    "--output",
    "--files",
)
def build_event_series(inputs: Inputs, options: Namespace) -> Report:
    """Sum an event log into series records at any cadence."""
    events = inputs.spark.read.parquet(options.events)
    records = aggregate_events_to_series(
        events,
        options.key,
        options.time,
        options.target,
        options.cadence,
        options.encode,
    )
    return {
        "records": write_json_lines(records, options.output, "records", options.files)
    }


@register_command("--records", "--output", "--family", "--set", *TIMELINE_OPTIONS)
def train(inputs: Inputs, options: Namespace) -> Report:
    """Train one model on all train records, save it and report its test errors."""
    records = inputs.records("train", "test")
    return training.train_forecaster(
        records, options.output, options.family, dict(options.set), inputs.timeline()
    ).report


@register_command(
    "--records", "--output", *SEARCH_OPTIONS, "--parallel", *TIMELINE_OPTIONS
)
def tune(inputs: Inputs, options: Namespace) -> Report:
    """Run or resume a Bayesian search for the settings with the least test RMSE."""
    return tuning.tune_forecaster(
        inputs.records("train", "test"),
        options.output,
        options.family,
        dict(options.ranges),
        options.trials,
        options.parallel,
        inputs.timeline(),
        dict(options.set),
    ).report


@register_command(
    *PANEL_OPTIONS,
    *("--updates", "--holidays?", "--calendar?", "--output", "--horizon", "--context"),
    *SPEC_OPTIONS,
    *SEARCH_OPTIONS,
)
def refresh_forecasts(inputs: Inputs, options: Namespace) -> Report:
    """Update the panel, tune on its last months, refit on all and publish the coming ones."""
    spec = inputs.spec()
    timeline = Timeline(horizon=options.horizon, context=options.context)
    tables = (
        inputs.panel(replace(spec, features=())),
        inputs.updates(spec),
        inputs.calendar(),
    )
    fixed = dict(options.set)
    ranges = dict(options.ranges)
    search = refresh.ModelSearch(options.family, fixed, ranges, options.trials)
    return refresh.refresh_forecasts(
        *tables, options.output, spec, search, timeline
    ).report


@register_command(
    "--records", "--channels", "--model?", "--output", "--files", *TIMELINE_OPTIONS
)
def score(inputs: Inputs, options: Namespace) -> Report:
    """Write a prediction record for every series record."""
    records = inputs.records(*options.channels or ["batch"])
    output = options.output
    if options.model:
        return scoring.score_with_model(
            records, options.model, output, options.files
        ).report
    return scoring.score_with_baseline(
        records, output, inputs.timeline(), options.files
    ).report


@register_command(
    "--predictions",
    "--suffix",
    *PANEL_OPTIONS,
    "--output",
    "--files",
    *TIMELINE_OPTIONS,
)
def compare(inputs: Inputs, options: Namespace) -> Report:
    """Write the panel with the median forecast of each of its rows."""
    lines = inputs.prediction_lines()
    panel = inputs.panel()
    return scoring.compare_with_actuals(
        lines, panel, options.output, inputs.timeline(), options.suffix, options.files
    ).report


@register_command(*PANEL_OPTIONS, "--updates", "--output", "--batches")
def upsert_panel(inputs: Inputs, options: Namespace) -> Report:
    """Merge new, revised and withdrawn values into a stored panel."""
    panel, feed = inputs.panel(), inputs.updates()
    return maintenance.upsert_panel(panel, feed, options.output, options.batches).report


@register_command(*PANEL_OPTIONS, "--updates", "--output")
def refresh_records(inputs: Inputs, options: Namespace) -> Report:
    """Rebuild the stored records of the series that have updates."""
    return maintenance.refresh_records(
        inputs.panel(), inputs.updates(), options.output
    ).report


@register_command(
    "--forecasts", "--trial-table", "--output", "--batches", *TIMELINE_OPTIONS
)
def publish_forecasts(inputs: Inputs, options: Namespace) -> Report:
    """Load trials into the serving table of each series' newest sound forecast."""
    return maintenance.publish_forecasts(
        inputs.forecasts(),
        inputs.trials(),
        options.output,
        options.batches,
        inputs.timeline(),
    ).report


def _run_streaming_job(
    job: StreamJob, options: Namespace, stream: DataFrame | None = None
) -> Report:
    """Run a streaming job, by default over the update feed."""
    if stream is None:
        stream = read_feed(
            job.spark, options.feed, "value_updates", options.files_per_batch
        )
    job.start(stream, options.every).awaitTermination()
    return {"output": job.output, "rows": job.result().count()}


@register_command(*STREAM_OPTIONS, "--holidays")
def stream_intake(inputs: Inputs, options: Namespace) -> Report:
    """Append each update of the feed exactly once, with its holiday count."""
    return _run_streaming_job(
        UpdateIntake(inputs.spark, options.output, inputs.holidays()), options
    )


@register_command(*STREAM_OPTIONS)
def stream_monitor(inputs: Inputs, options: Namespace) -> Report:
    """Keep daily counts of the feed's deliveries, bad rows and late arrivals."""
    return _run_streaming_job(FeedMonitor(inputs.spark, options.output), options)


@register_command(*STREAM_OPTIONS)
def stream_latest(inputs: Inputs, options: Namespace) -> Report:
    """Keep each series' most recent value current."""
    return _run_streaming_job(LatestValues(inputs.spark, options.output), options)


@register_command(*STREAM_OPTIONS, *TIMELINE_OPTIONS)
def stream_forecasts(inputs: Inputs, options: Namespace) -> Report:
    """Refresh the baseline forecast of every series that the feed touches."""
    return _run_streaming_job(
        RollingForecast(inputs.spark, options.output, inputs.timeline()), options
    )


@register_command(*STREAM_OPTIONS, "--forecasts", *TIMELINE_OPTIONS)
def stream_errors(inputs: Inputs, options: Namespace) -> Report:
    """Keep each trial's monthly error current as actual values arrive."""
    job = ForecastErrors(
        inputs.spark, options.output, inputs.forecasts(), inputs.timeline()
    )
    return _run_streaming_job(job, options)


@register_command(*STREAM_OPTIONS, "--forecasts", *TIMELINE_OPTIONS)
def stream_alerts(inputs: Inputs, options: Namespace) -> Report:
    """Record every arriving value that lies outside its forecast interval."""
    job = IntervalAlerts(
        inputs.spark, options.output, inputs.forecasts(), inputs.timeline()
    )
    return _run_streaming_job(job, options)


@register_command(*STREAM_OPTIONS, *TIMELINE_OPTIONS)
def stream_predictions(inputs: Inputs, options: Namespace) -> Report:
    """Keep a table of dated median forecasts current as the scorer's files land."""
    lines = read_line_feed(
        inputs.spark, options.feed, f"*{OUTPUT_SUFFIX}", options.files_per_batch
    )
    return _run_streaming_job(
        ScorerFileJob(inputs.spark, options.output, inputs.timeline()), options, lines
    )


@register_command("name", "--data", "--output?", "--rows")
def query(inputs: Inputs, options: Namespace) -> Report | None:
    """Run a ready-made query, and show its first rows or store all of them."""
    rows = catalog()[options.name](inputs.spark, options.data)
    if options.output:
        return {"result": write_parquet(rows, options.output, options.name)}
    rows.show(options.rows)
    return None
