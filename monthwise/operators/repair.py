"""Repair panel rows whose zip or month is in a non-standard format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import add_once
from monthwise.functions.months import (
    is_month,
    month_label,
    month_number,
    month_of_date,
)
from monthwise.functions.numbers import finite_or_null
from monthwise.functions.spellings import parse_date_column
from monthwise.functions.text import pad_zip
from monthwise.operators.calendar import with_holiday_count


def with_parsed_month(df: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Add `month`, the month number parsed from the trimmed `year_month` (null if unparseable)."""
    month = month_of_date(parse_date_column(F.trim("year_month"), date_formats))
    if date_formats[0] in ("yyyy-M", "yyyy-MM"):
        # Fast path: nearly all rows are already in canonical format and can skip regex parsing.
        is_canonical = is_month("year_month") & (F.col("year_month") > "0001")
        month = F.when(is_canonical, month_number("year_month")).otherwise(month)
    return add_once(df, month=month)


def normalize_calendar_dates(
    holidays: DataFrame, date_formats: Sequence[str]
) -> DataFrame:
    """Normalize holiday dates to yyyy-MM-dd or null, keeping the original value in `written`."""
    date = parse_date_column(F.trim("holiday_date"), date_formats).cast("string")
    return holidays.withColumns(
        {"written": F.col("holiday_date"), "holiday_date": date}
    )


def build_repaired_panel(parsed: DataFrame, holidays: DataFrame) -> DataFrame:
    """Deduplicate `with_parsed_month` output by normalized zip and month, and add holiday counts.

    Uses the maximum finite value of the rows that needed no repair, falling back to repaired rows.
    """
    zip_code = pad_zip(F.trim("zip"))
    value = finite_or_null("median_value")
    is_canonical = F.equal_null(zip_code, F.col("zip")) & is_month("year_month")
    preferred_value = F.when(F.col("sound"), F.col("value"))
    deduplicated = (
        parsed.filter(F.isnotnull("month"))
        .select(
            zip_code.alias("zip"),
            "month",
            value.alias("value"),
            is_canonical.alias("sound"),
        )
        .groupBy("zip", "month")
        .agg(
            F.coalesce(F.max(preferred_value), F.max("value")).alias("value"),
            F.count("*").alias("source_rows"),
            F.count_if(~F.col("sound")).alias("repaired_rows"),
        )
    )
    return with_holiday_count(deduplicated, holidays, null_without="value").select(
        "zip",
        month_label("month").alias("year_month"),
        F.col("value").alias("median_value"),
        "cnt_holidays",
        "source_rows",
        "repaired_rows",
    )
