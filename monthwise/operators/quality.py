"""Data quality checks for the rows, labels and features of the long panel."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import union_all
from monthwise.core.skew import SizedCheckpoint, join_lookup, checkpoint_and_measure
from monthwise.functions.months import is_month, month_label
from monthwise.functions.numbers import is_positive
from monthwise.operators.calendar import with_holiday_count
from monthwise.operators.series import (
    filter_valid_keys,
    build_period_blocks,
    explode_yearly_blocks,
)
from monthwise.sources.tables import TABLE_COLUMNS

_COLUMNS = list(TABLE_COLUMNS["zip_months"])

# A zip is five or more digits with an optional suffix. All zeros indicates a missing zip.
_ZIP_PATTERN = r"^[0-9]{5,}(-[0-9]{4})?\z"
_PLACEHOLDER_ZIP = "00000"


class ValidationResult(NamedTuple):
    """The `clean` rows, and the `rejected` rows with a reason (`verdict`) and count (`copies`)."""

    clean: DataFrame
    rejected: DataFrame


def _row_level_verdict() -> Column:
    """Return the rejection reason for the first failed row-level check, or null if all pass."""
    zip_code = F.col("zip")
    value = F.col("median_value")
    return (
        F.when(
            zip_code.isNull()
            | (zip_code == _PLACEHOLDER_ZIP)
            | ~zip_code.rlike(_ZIP_PATTERN),
            "bad_zip",
        )
        .when(~is_month("year_month"), "bad_month")
        .when(~is_positive(value), "bad_value")
        .when(value.isNull() != F.isnull("cnt_holidays"), "feature_mismatch")
    )


def _find_duplicate_keys(panel: DataFrame) -> SizedCheckpoint:
    """Return the duplicate (zip, month) keys, with their row count in `sharing`."""
    occurrences = filter_valid_keys(panel).withColumn("found", F.lit(1))
    yearly_blocks = build_period_blocks(
        occurrences, ["zip"], ["found"], combine="count"
    )
    duplicates = explode_yearly_blocks(yearly_blocks, "found").filter(
        F.col("value") > 1
    )
    year_month = month_label("month").alias("year_month")
    return checkpoint_and_measure(
        duplicates.select("zip", year_month, F.col("value").alias("sharing"))
    )


def validate_rows(panel: DataFrame) -> ValidationResult:
    """Split the panel into valid rows, unique by (zip, month), and rejected rows.

    Only counts per zip and year are shuffled to find duplicate keys. Rows with those keys are then
    deduplicated on all columns: extra copies are rejected as `duplicate`, and distinct rows that
    still share a key are rejected as `conflict`.
    """
    key_cols = ["zip", "year_month"]
    reason = F.col("verdict")
    copies = F.col("copies")
    rows = panel.select(*_COLUMNS, _row_level_verdict().alias("verdict"))
    annotated = join_lookup(rows, _find_duplicate_keys(panel), key_cols)
    is_clean = reason.isNull() & F.isnull("sharing")
    flagged = checkpoint_and_measure(
        annotated.filter(~is_clean)
        .groupBy(*_COLUMNS, "verdict")
        .agg(F.count("*").alias("copies"))
    )
    distinct_rows = flagged.frame.filter(reason.isNull())
    conflict_keys = flagged.narrowed(
        distinct_rows.groupBy(*key_cols).count().filter(F.col("count") > 1)
    )
    conflicts = join_lookup(distinct_rows, conflict_keys, key_cols, "left_semi")
    deduplicated = join_lookup(distinct_rows, conflict_keys, key_cols, "left_anti")
    clean = [annotated.filter(is_clean), deduplicated]
    rejected = [
        flagged.frame.filter(reason.isNotNull()),
        conflicts.withColumns({"verdict": F.lit("conflict"), "copies": F.lit(1)}),
        distinct_rows.filter(copies > 1).withColumns(
            {"verdict": F.lit("duplicate"), "copies": copies - 1}
        ),
    ]
    return ValidationResult(
        union_all(df.select(*_COLUMNS) for df in clean), union_all(rejected)
    )


def detect_label_conflicts(panel: DataFrame) -> DataFrame:
    """Return the (state, city) pairs of zips that have more than one, flagging the most frequent."""
    label_counts = checkpoint_and_measure(
        filter_valid_keys(panel)
        .groupBy("zip", "state", "city")
        .agg(
            F.count("*").alias("row_count"),
            month_label(F.min("month")).alias("first_month"),
            month_label(F.max("month")).alias("last_month"),
        )
    )
    sort_key = F.struct(
        -F.col("row_count"), F.isnull("state"), "state", F.isnull("city"), "city"
    )
    top_labels = (
        label_counts.frame.groupBy("zip")
        .agg(F.count("*").alias("pairs"), F.min(sort_key).alias("main"))
        .filter(F.col("pairs") > 1)
    )
    conflicts = join_lookup(
        label_counts.frame, label_counts.narrowed(top_labels), ["zip"], "inner"
    )
    is_main = F.equal_null("state", "main.state") & F.equal_null("city", "main.city")
    return conflicts.select(*label_counts.frame.columns, is_main.alias("is_main"))


def compare_holiday_counts(panel: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare the panel's holiday counts with the calendar's for each month.

    Packed records take this feature from the panel, while aligned and future records take it from
    the calendar. Mismatches cause training-serving skew if a model trains on one and scores the other.
    """
    panel_count = F.col("stated")
    row_count = F.col("count")
    return (
        filter_valid_keys(panel.filter(F.isnotnull("cnt_holidays")))
        .groupBy("month", F.col("cnt_holidays").alias("stated"))
        .count()
        .transform(with_holiday_count, holidays)
        .withColumnRenamed("cnt_holidays", "calendar_count")
        .groupBy(month_label("month").alias("year_month"), "calendar_count")
        .agg(
            F.min(panel_count).alias("lowest_count"),
            F.max(panel_count).alias("highest_count"),
            F.sum(row_count).alias("row_count"),
            F.sum(
                F.when(panel_count != F.col("calendar_count"), row_count).otherwise(0)
            ).alias("differing"),
        )
    )
