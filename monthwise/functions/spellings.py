"""Consistent parsing of supplier date formats in column names and values.

In a format, `yyyy`, `MM` and `dd` match that many ASCII digits, `M` and `d` match one or two, and
all other characters are literals. Formats without a day default to the first of the month.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_DATE_FORMATS = ("m_yyyy_MM_dd", "yyyy-MM-dd")
COMMON_DATE_FORMATS = (
    "yyyy-M",
    "yyyy/M",
    "yyyyMM",
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyyMMdd",
    "M/d/yyyy",
)

_FIELD = re.compile("(yyyy|MM?|dd?)")


def _date_format_to_regex(spelling: str) -> tuple[str, dict[str, int]]:
    """Return a regex valid in Python and Java, with group indices for `y`, `M` and optional `d`."""
    parts = _FIELD.split(spelling)
    groups = {field[0]: index for index, field in enumerate(parts[1::2], 1)}
    if not {"y", "M"} <= groups.keys() or len(groups) != len(parts) // 2:
        raise ValueError(
            f"a date spelling needs one year and one month, unlike {spelling!r}"
        )
    parts[1::2] = (
        f"([0-9]{{{len(field)},{max(len(field), 2)}}})" for field in parts[1::2]
    )
    parts[0::2] = map(re.escape, parts[0::2])
    return "".join(parts), groups


def parse_date(text: str, date_formats: Sequence[str]) -> datetime.date | None:
    """Parse text with the first format that yields a valid date, or return None."""
    for pattern, groups in map(_date_format_to_regex, date_formats):
        if match := re.fullmatch(pattern, text):
            with suppress(ValueError):
                return datetime.date(
                    *(int(match[groups[f]]) if f in groups else 1 for f in "yMd")
                )
    return None


def parse_date_column(text: Column, date_formats: Sequence[str]) -> Column:
    """Parse a string column with the same rules as `parse_date`."""
    dates = []
    for pattern, groups in map(_date_format_to_regex, date_formats):
        anchored_pattern = rf"^{pattern}\z"
        replacement = "-".join(
            f"${groups[field]}" if field in groups else "1" for field in "yMd"
        )
        date = F.regexp_replace(text, anchored_pattern, replacement).try_cast("date")
        dates.append(F.when(text.rlike(anchored_pattern) & (F.year(date) > 0), date))
    return F.coalesce(*dates)
