"""Parse the raw lines of wide CSV releases using each file's own header.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting, so the
lines are validated and split with column expressions instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import add_once, explode_positions, repartition_small_scan
from monthwise.core.skew import SizedCheckpoint, join_lookup, checkpoint_and_measure
from monthwise.functions import text
from monthwise.functions.arrays import inclusive_range, non_null_positions
from monthwise.functions.months import (
    MONTHS_PER_YEAR,
    month_label,
    month_of_date,
    real_date,
)
from monthwise.operators.series import build_period_blocks, explode_yearly_blocks

# Maps each key column to its header name in a release file.
KEY_HEADERS = {"zip": "RegionName", "city": "City", "state": "State"}

CELL_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "year_month": "string",
    "release_date": "date",
    "zip": "string",
    "city": "string",
    "state": "string",
    "median_value": "double",
}
REJECTED_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "release_date": "date",
    "reason": "string",
    "line": "string",
}
# The merged panel has one row per zip and year (`block`). `statements` holds the twelve monthly
# values reported by each file, and `merged` holds the resolved result for each month.
MERGED_COLUMNS = {
    "zip": "string",
    "block": "int",
    "statements": "array<struct<release_date: date, file_name: string, stated: array<double>>>",
    "merged": "array<struct<median_value: double, release_date: date, revisions: int>>",
}


def parse_file_headers(
    lines: DataFrame, required: Sequence[str] = tuple(KEY_HEADERS)
) -> SizedCheckpoint:
    """Parse each file's header (its lowest-numbered line) into key and month column positions.

    `required` lists the keys that must be present for `header_ok` to be true.
    """
    # Find the header's line number first to avoid sorting the long line strings.
    first_line_nos = checkpoint_and_measure(
        lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    )
    headers = join_lookup(lines, first_line_nos, ["file_name", "line_no"], "inner")
    with_names = add_once(
        headers, names=F.transform(text.split_csv_fields("line"), text.unquote)
    )
    with_dates = add_once(
        with_names,
        dates=F.transform("names", lambda name: month_of_date(real_date(name))),
    )
    header_ok = text.is_well_quoted("line")
    for key in required:
        header_ok &= F.array_contains("names", KEY_HEADERS[key])
    layouts = with_dates.select(
        "file_name",
        F.col("line_no").alias("header_no"),
        header_ok.alias("header_ok"),
        F.array_size("names").alias("width"),
        *(
            (F.array_position("names", header) - 1).cast("int").alias(f"{key}_at")
            for key, header in KEY_HEADERS.items()
        ),
        non_null_positions("dates").alias("months_at"),
        F.array_compact("dates").alias("months"),
    )
    return checkpoint_and_measure(layouts)


def validate_lines(lines: DataFrame, headers: SizedCheckpoint) -> DataFrame:
    """Validate each data line, extracting its keys and setting `reason` if it is rejected.

    `cells` holds a line's comma-separated monthly values, and `months` the corresponding months.
    The raw text is retained only for rejected lines.
    """
    with_headers = join_lookup(
        repartition_small_scan(lines), headers, ["file_name"], "inner"
    )
    with_fields = add_once(
        with_headers.filter(F.col("line_no") > F.col("header_no")),
        fields=text.split_csv_fields("line"),
    )
    parsed = add_once(
        with_fields,
        cells=F.array_join(
            F.transform("months_at", lambda index: F.get("fields", index)), ","
        ),
        **{key: text.unquote(F.get("fields", f"{key}_at")) for key in KEY_HEADERS},
    )
    reason = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(~text.is_well_quoted("line"), "broken_quoting")
        .when(F.array_size("fields") != F.col("width"), "wrong_field_count")
        .when(~text.is_numeric_csv_line("cells"), "bad_number")
    )
    return add_once(parsed, reason=reason).select(
        "file_name",
        "line_no",
        "release_date",
        "reason",
        F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
        text.pad_zip("zip").alias("zip"),
        text.replace_null_markers("city").alias("city"),
        text.replace_null_markers("state").alias("state"),
        "months",
        F.replace("cells", F.lit('"')).alias("cells"),
    )


def _explode_cells(validated: DataFrame) -> DataFrame:
    """Explode each accepted line into one row per month column, with `month` and `value`."""
    accepted = validated.filter(F.isnull("reason") & (F.array_size("months") > 0))
    return explode_positions(accepted, F.split("cells", ",")).withColumns(
        {
            "month": F.get("months", "position"),
            "value": text.replace_null_markers("value").try_cast("double"),
        }
    )


def get_accepted_cells(validated: DataFrame) -> DataFrame:
    """Return the accepted lines in long format, including empty cells."""
    derived_columns = {
        "year_month": month_label("month"),
        "median_value": F.col("value"),
    }
    return _explode_cells(validated).withColumns(derived_columns).select(*CELL_COLUMNS)


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location, rejection reason and raw text."""
    return validated.filter(F.isnotnull("reason")).select(*REJECTED_COLUMNS)


def collect_release_statements(validated: DataFrame) -> DataFrame:
    """Collect the monthly values reported by each file of a release, per zip and year.

    `stated` holds each month's maximum, NaN if all its cells are empty, or null if it has no cells.
    """
    cells = _explode_cells(validated).withColumn(
        "stated", F.coalesce("value", F.lit(math.nan))
    )
    # NaN sorts above every number, so the minimum of the negated values is NaN only if all are NaN.
    negated = cells.withColumn("stated", -F.col("stated"))
    yearly_blocks = build_period_blocks(
        negated, ["zip", "release_date", "file_name"], ["stated"], combine="min"
    )
    max_values = F.transform("stated", lambda value: -value).alias("stated")
    statement = F.struct("release_date", "file_name", max_values)
    return yearly_blocks.groupBy("zip", "block").agg(
        F.collect_list(statement).alias("arrived")
    )


def _combine_by_release(statements: Column) -> Column:
    """Merge sorted per-file statements into one statement per release."""

    def elementwise_max(acc: Column, values: Column) -> Column:
        return F.zip_with(acc, values, lambda left, right: -F.least(-left, -right))

    def merge_release_files(date: Column) -> Column:
        file_values = F.filter(statements, lambda stmt: stmt["release_date"] == date)[
            "stated"
        ]
        remaining = F.slice(file_values, 2, F.array_size(file_values))
        max_values = F.aggregate(remaining, F.get(file_values, 0), elementwise_max)
        return F.struct(date.alias("release_date"), max_values.alias("stated"))

    return F.transform(
        F.array_distinct(statements["release_date"]), merge_release_files
    )


def _merged_month(slot: Column) -> Column:
    """Return a month's latest value and revision count from `releases`, or null if unreported."""

    def apply_release(acc: Column, statement: Column) -> Column:
        value = F.get(statement["stated"], slot)
        changed = (value != acc["median_value"]).cast("int")
        updated = F.struct(
            value.alias("median_value"),
            statement["release_date"].alias("release_date"),
            F.zeroifnull(acc["revisions"] + changed).alias("revisions"),
        )
        return F.nvl2(value, updated, acc)

    typed_null = F.get(F.lit(None).cast(MERGED_COLUMNS["merged"]), 0)
    return F.aggregate("releases", typed_null, apply_release)


def merge_statements(statements: DataFrame, existing: DataFrame) -> DataFrame:
    """Upsert one release's statements into the existing rows, keyed by zip and year.

    Each row retains every file's statement. A late-arriving file is therefore added to its release,
    a reloaded file replaces its previous statement, and an older release loaded out of order counts
    toward the revisions without overwriting the latest value.
    """

    def should_retain(previous: Column) -> Column:
        same_release = previous["release_date"] == F.get("arrived", 0)["release_date"]
        return ~(
            same_release & F.array_contains("arrived.file_name", previous["file_name"])
        )

    retained = F.coalesce(F.filter("statements", should_retain), F.array())
    return (
        statements.join(existing, ["zip", "block"], "left")
        .transform(add_once, kept=F.sort_array(F.concat(retained, "arrived")))
        .transform(add_once, releases=_combine_by_release(F.col("kept")))
        .withColumn("statements", F.col("kept"))
        .withColumn(
            "merged",
            F.transform(inclusive_range(0, MONTHS_PER_YEAR - 1), _merged_month),
        )
        .select(*MERGED_COLUMNS)
    )


def explode_merged_panel(panel: DataFrame) -> DataFrame:
    """Explode the merged panel into one row per zip and month reported by any release."""
    return (
        explode_yearly_blocks(panel, "merged")
        .select("zip", month_label("month").alias("year_month"), "value.*")
        .withColumn("median_value", F.nanvl("median_value", F.lit(None)))
    )
