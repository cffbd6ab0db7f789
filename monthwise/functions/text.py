"""Postal code normalization and strict CSV field parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.columns import ColumnOrName, as_column

ZIP_WIDTH = 5

# Strings that suppliers use for missing values in CSV fields.
NULL_MARKERS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null"]

# Quantifiers are possessive so that lines of any length match without backtracking or recursion.
_FIELD = '"(?:[^"]++|"")*+"|[^",]*+'
DECIMAL = "[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_CELL = "|".join([DECIMAL, *NULL_MARKERS])


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad text with zeros to `width`. Unlike `lpad`, this never truncates longer strings."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def pad_zip(code: ColumnOrName) -> Column:
    """Restore a postal code's leading zeros, treating null as an empty string."""
    return zero_pad(F.coalesce(as_column(code).cast("string"), F.lit("")), ZIP_WIDTH)


def replace_null_markers(text: ColumnOrName) -> Column:
    """Replace values in `NULL_MARKERS` with null."""
    text = as_column(text)
    return F.when(~text.isin(NULL_MARKERS), text)


def _append_delimiter(line: ColumnOrName) -> Column:
    return F.concat(line, F.lit(","))


def is_well_quoted(line: ColumnOrName) -> Column:
    """Check whether every CSV field has no quotes or is fully quoted with inner quotes doubled."""
    return _append_delimiter(line).rlike(f"^(?:(?:{_FIELD}),)++$")


def is_numeric_csv_line(line: ColumnOrName) -> Column:
    """Check whether every CSV field, quoted or not, is a decimal number or a null marker."""
    return _append_delimiter(line).rlike(f'^(?:(?:{_CELL}|"(?:{_CELL})"),)++$')


def split_csv_fields(line: ColumnOrName) -> Column:
    """Split a correctly quoted CSV line into fields, preserving their quotes."""
    return F.regexp_extract_all(_append_delimiter(line), F.lit(f"({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from `split_csv_fields`."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
