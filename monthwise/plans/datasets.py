"""Jobs that write series records as JSON Lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import checkpoint, run_concurrently
from monthwise.core.frames import require_columns, union_all
from monthwise.functions.columns import is_true
from monthwise.functions.months import format_month, parse_month
from monthwise.operators import datasets
from monthwise.operators.calendar import calendar_report
from monthwise.operators.datasets import Channels
from monthwise.operators.profiling import (
    count_duplicates,
    summarize_panel,
    summarize_splits,
)
from monthwise.operators.records import feature_length
from monthwise.plans.job import JobResult, finish_job, log
from monthwise.settings import PANEL, TIMELINE, PanelSpec, Timeline
from monthwise.sources.sinks import write_json_lines


def _union_channels(channels: Channels) -> DataFrame:
    """Union the records of all channels, adding the channel name as `dataset`."""
    return union_all(
        records.select(F.lit(name).alias("dataset"), "*")
        for name, records in channels.items()
    )


def _write_channels(channels: Channels, output: str, files: int | None) -> DataFrame:
    all_records = _union_channels(channels)
    run_concurrently(
        all_records.sparkSession,
        *(
            partial(write_json_lines, records, output, name, files)
            for name, records in channels.items()
        ),
    )
    return all_records


def build_packed_datasets(
    panel: DataFrame,
    output: str,
    spec: PanelSpec = PANEL,
    timeline: Timeline = TIMELINE,
    files: int | None = None,
) -> JobResult:
    """Write `train`, `test` and `batch` records whose arrays omit missing months.

    The report summarizes the splits. It also counts rows with an invalid zip or month, and rows
    with a duplicate (zip, month) key.
    """
    require_columns(panel.columns, spec.column_types, "the panel")
    panel = spec.standardize(panel)
    panel_summary = checkpoint(summarize_panel(panel, spec.categories, timeline))

    def write_datasets() -> DataFrame:
        channels = datasets.create_packed_datasets(panel, panel_summary, spec, timeline)
        for name, records in channels.items():
            channels[name] = records.withColumnRenamed("zip", spec.series)
        return _write_channels(channels, output, files)

    records, split_summary, duplicate_count, total_count = run_concurrently(
        panel.sparkSession,
        write_datasets,
        lambda: summarize_splits(panel_summary).collect(),
        lambda: count_duplicates(panel_summary),
        panel.count,
    )
    splits = {row.split_name: row.asDict() for row in split_summary}
    invalid_count = total_count - splits["full"]["row_count"]
    if invalid_count or duplicate_count:
        log.warning(
            "%d panel rows have no usable key and %d repeat one",
            invalid_count,
            duplicate_count,
        )
    return finish_job(
        records,
        output,
        splits=splits,
        unusable_rows=invalid_count,
        repeated_rows=duplicate_count,
    )


def verify_alignment(
    channels: Channels, timeline: Timeline = TIMELINE
) -> dict[str, int]:
    """Return record counts per channel, raising ValueError if any feature has the wrong length."""
    expected_length = feature_length("dataset", timeline)
    is_aligned = is_true(
        F.forall(
            "dynamic_feat", lambda feature: F.array_size(feature) == expected_length
        )
    )
    count_aggs = (F.count_if(F.col("dataset") == name) for name in channels)
    misaligned_count, *counts = (
        _union_channels(channels).select(F.count_if(~is_aligned), *count_aggs).first()
    )
    if misaligned_count:
        raise ValueError(
            f"{misaligned_count} records have features of the wrong length"
        )
    return dict(zip(channels, counts))


def build_aligned_datasets(
    panel: DataFrame,
    holidays: DataFrame,
    output: str,
    timeline: Timeline = TIMELINE,
    files: int | None = None,
    spec: PanelSpec = PANEL,
) -> JobResult:
    """Validate and write `train`, `test` and `batch` records with arrays indexed by calendar month."""
    channels = datasets.create_aligned_datasets(panel, holidays, timeline, spec)
    counts = verify_alignment(channels, timeline)
    return finish_job(_write_channels(channels, output, files), output, records=counts)


def build_future_records(
    panel: DataFrame,
    holidays: DataFrame,
    output: str,
    timeline: Timeline = TIMELINE,
    files: int | None = None,
) -> JobResult:
    """Write `batch` records for forecasting beyond the last observed month.

    That month replaces the timeline's cutoff. The report indicates whether the holiday calendar
    extends to the end of the horizon.
    """
    future_timeline, calendar_stats = run_concurrently(
        panel.sparkSession,
        lambda: datasets.move_cutoff_to_last_observation(panel, timeline),
        lambda: calendar_report(holidays),
    )
    horizon_end = format_month(future_timeline.last_forecast)
    calendar_end = calendar_stats["calendar_ends"]
    covers_horizon = (
        calendar_end is not None
        and parse_month(calendar_end) >= future_timeline.last_forecast
    )
    if not covers_horizon:
        log.warning(
            "the calendar ends before %s; later months get no holidays", horizon_end
        )
    records = checkpoint(
        datasets.create_future_records(panel, holidays, future_timeline)
    )
    return finish_job(
        records,
        output,
        batch=write_json_lines(records, output, "batch", files),
        horizon_ends=horizon_end,
        calendar_covers_horizon=covers_horizon,
        **calendar_stats,
    )
