"""Jobs that build and validate the long-format panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import run_concurrently
from monthwise.core.frames import union_all
from monthwise.functions.months import parse_month_columns
from monthwise.operators.calendar import calendar_report
from monthwise.operators.quality import validate_rows
from monthwise.operators.reshape import ignored_columns, to_long_panel
from monthwise.plans.job import JobResult, finish_job, log
from monthwise.settings import WIDE, WideSpec
from monthwise.sources.sinks import write_and_read_back, write_csv


def prepare_panel(
    wide: DataFrame,
    holidays: DataFrame,
    output: str,
    files: int | None = None,
    spec: WideSpec = WIDE,
) -> JobResult:
    """Unpivot a wide table, add holiday counts and write the result to `panel` as CSV."""
    panel = to_long_panel(wide, holidays, spec=spec)
    path, calendar_stats = run_concurrently(
        wide.sparkSession,
        lambda: write_csv(panel, output, "panel", files),
        lambda: calendar_report(holidays),
    )
    if invalid_date_count := calendar_stats["unreadable_calendar_dates"]:
        log.warning(
            "%d calendar rows have no readable date and count nowhere",
            invalid_date_count,
        )
    month_count = len(parse_month_columns(wide.columns, spec.spellings))
    ignored_cols = ignored_columns(wide, [spec.key, *spec.labels], spec.spellings)
    if possible_month_cols := [
        name for name in ignored_cols if any(map(str.isdigit, name))
    ]:
        log.warning(
            "columns were ignored that may be months: %s",
            ", ".join(possible_month_cols),
        )
    return finish_job(
        panel,
        output,
        panel=path,
        months=month_count,
        ignored_columns=ignored_cols,
        **calendar_stats,
    )


def validate_panel(panel: DataFrame, output: str) -> JobResult:
    """Write valid rows to `clean` and rejected rows, with their `verdict`, to `quarantine`.

    Duplicate rows with the same verdict are quarantined as one row, with their count in `copies`.
    The result contains row counts by state and verdict.
    """
    validated = validate_rows(panel)
    clean, quarantine = run_concurrently(
        panel.sparkSession,
        lambda: write_and_read_back(validated.clean, output, "clean"),
        lambda: write_and_read_back(validated.rejected, output, "quarantine"),
    )
    valid_rows = clean.withColumns({"verdict": F.lit("ok"), "copies": F.lit(1)})
    counts = (
        union_all([valid_rows, quarantine])
        .groupBy("state", "verdict")
        .agg(F.sum("copies").alias("row_count"))
    )
    return finish_job(
        counts, output, clean=f"{output}/clean", quarantine=f"{output}/quarantine"
    )
