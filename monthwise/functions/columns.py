"""Helpers for referencing and naming columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
ColumnOrInt = Column | int


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name from a header or setting so dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains special characters."""
    return F.col(quoted(name))


def scratch_name(purpose: str) -> str:
    """Generate a temporary column name that avoids collisions with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().int % 10**12}"


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return condition.eqNullSafe(True)
