"""Months encoded as integers (12 * year + month - 1) to simplify calendar arithmetic.

Years have four digits, so there are at most 120,000 months. This bounds any structure with one
entry per month, such as a series or a monthly calendar, regardless of panel size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.arrays import array_literal
from monthwise.functions.columns import ColumnOrName, as_column
from monthwise.functions.spellings import HEADER_DATE_FORMATS, parse_date
from monthwise.functions.text import zero_pad

MONTHS_PER_YEAR = 12
MONTHS_PER_QUARTER = 3

MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"
DATE_PATTERN = MONTH_PATTERN + "-[0-9]{2}"

_MONTH_SUFFIXES = [f"-{month:02d}" for month in range(1, MONTHS_PER_YEAR + 1)]


def parse_month(label: str) -> int:
    """Parse a yyyy-MM or yyyy-MM-dd config value into a month number."""
    if not re.fullmatch(f"{MONTH_PATTERN}|{DATE_PATTERN}", label):
        raise ValueError(f"not a month: {label!r}")
    return int(label[:4]) * MONTHS_PER_YEAR + int(label[5:7]) - 1


def format_month(number: int) -> str:
    """Format a month number as yyyy-MM."""
    return f"{number // MONTHS_PER_YEAR:04d}-{number % MONTHS_PER_YEAR + 1:02d}"


def parse_month_columns(
    names: Iterable[str], date_formats: Sequence[str] = HEADER_DATE_FORMATS
) -> dict[str, int]:
    """Map column names that are valid dates, like m_1996_01_31 or 1996-01-31, to month numbers."""
    dates = {name: parse_date(name, date_formats) for name in names}
    return {name: parse_month(date.isoformat()) for name, date in dates.items() if date}


def is_month(text: ColumnOrName) -> Column:
    """Check whether the text is exactly yyyy-MM. Never returns null.

    This runs on every panel row and is much cheaper than a regular expression: the suffix check
    validates the month and the length, and the cast accepts only digits for the year.
    """
    is_date = as_column(text).try_cast("date").isNotNull()
    return is_date & F.substr(text, F.lit(5)).isin(_MONTH_SUFFIXES)


def month_of_date(date: ColumnOrName) -> Column:
    """Convert a date to a month number."""
    return F.year(date) * MONTHS_PER_YEAR + F.month(date) - 1


def month_number(text: ColumnOrName) -> Column:
    """Convert text already validated by `is_month` to a month number."""
    return month_of_date(as_column(text).try_cast("date"))


def month_or_null(text: ColumnOrName) -> Column:
    """Convert text to a month number, or null if it is not exactly yyyy-MM."""
    return F.when(is_month(text), month_number(text))


def month_start(number: ColumnOrName) -> Column:
    """Convert a month number to the first day of that month."""
    return F.add_months(F.expr("DATE '0000-01-01'"), number)


def month_label(number: ColumnOrName) -> Column:
    """Format a month number column as yyyy-MM, preserving nulls."""
    year = F.floor(as_column(number) / MONTHS_PER_YEAR).cast("string")
    suffix = F.get(
        array_literal(_MONTH_SUFFIXES, "string"), F.pmod(number, MONTHS_PER_YEAR)
    )
    return F.concat(zero_pad(year, 4), suffix)


def real_date(text: ColumnOrName) -> Column:
    """Parse text strictly as a yyyy-MM-dd date, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(rf"^{DATE_PATTERN}\z"), text.try_cast("date"))


class Cadence(NamedTuple):
    """Conversions from a date to its period number, and from a period number to its start date."""

    period: Callable[[Column], Column]
    first_day: Callable[[Column], Column]


CADENCES = {
    "day": Cadence(F.unix_date, F.date_from_unix_date),
    # Weeks start on Monday, three days before the epoch.
    "week": Cadence(
        lambda date: F.floor((F.unix_date(date) + 3) / 7).cast("int"),
        lambda week: F.date_from_unix_date(week * 7 - 3),
    ),
    "month": Cadence(month_of_date, month_start),
    "quarter": Cadence(
        lambda date: F.year(date) * 4 + F.quarter(date) - 1,
        lambda quarter: month_start(quarter * MONTHS_PER_QUARTER),
    ),
}
