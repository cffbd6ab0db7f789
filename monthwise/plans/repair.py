"""Jobs that store a panel with its zips and months put right."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import run_concurrently
from monthwise.core.frames import require_columns
from monthwise.functions.columns import named
from monthwise.functions.spellings import COMMON_DATE_FORMATS
from monthwise.operators.repair import (
    build_repaired_panel,
    normalize_calendar_dates,
    with_parsed_month,
)
from monthwise.operators.reshape import ignored_columns, unpivot_months
from monthwise.plans.job import JobResult, finish_job, log
from monthwise.settings import PANEL, PanelSpec
from monthwise.sources.sinks import write_and_read_back


def repair_panel(
    panel: DataFrame,
    holidays: DataFrame,
    output: str,
    spec: PanelSpec = PANEL,
    spellings: Sequence[str] = COMMON_DATE_FORMATS,
) -> JobResult:
    """Store one row per zip and month in `panel`, under the spec's names of key, time and target.

    Rows whose date has none of the spellings go to `quarantine` or `calendar_quarantine`.
    """
    spec = replace(spec, categories=(), features=())
    require_columns(panel.columns, spec.column_types, "the panel")
    dated = with_parsed_month(spec.standardize(panel), spellings)
    calendar = normalize_calendar_dates(holidays, spellings)
    undated = spec.restore(dated.filter(F.isnull("month")).drop("month"))
    unreadable = calendar.filter(F.isnull("holiday_date")).select(
        "written", "holiday_name"
    )
    repaired, lost_rows, lost_days = run_concurrently(
        panel.sparkSession,
        lambda: write_and_read_back(
            spec.restore(build_repaired_panel(dated, calendar)), output, "panel"
        ),
        lambda: write_and_read_back(undated, output, "quarantine").count(),
        lambda: write_and_read_back(unreadable, output, "calendar_quarantine").count(),
    )
    if lost_rows or lost_days:
        log.warning(
            "%d panel rows and %d holidays have no readable date", lost_rows, lost_days
        )
    return finish_job(
        repaired,
        output,
        panel=f"{output}/panel",
        unreadable_rows=lost_rows,
        unreadable_calendar_dates=lost_days,
    )


def repair_wide_panel(
    wide: DataFrame,
    holidays: DataFrame,
    output: str,
    key: str = "regionname",
    spellings: Sequence[str] = COMMON_DATE_FORMATS,
) -> JobResult:
    """`repair_panel` for a table with a column per month. It also reports the `ignored_columns`."""
    require_columns(wide.columns, [key], "the wide table")
    cells = unpivot_months(wide, [named(key).alias("zip")], spellings)
    panel = cells.withColumn("year_month", F.col("heading"))
    result = repair_panel(panel, holidays, output, spellings=spellings)
    ignored = ignored_columns(wide, [key], spellings)
    return finish_job(result.rows, output, **result.report, ignored_columns=ignored)
