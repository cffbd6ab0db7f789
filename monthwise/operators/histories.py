"""Per-zip update history: an array of the latest update for each month, sorted by month.

This is the only state a job needs to apply later updates to a series. Deletes are kept as
tombstones so that a late-arriving older update cannot restore a value. The array's length is
bounded by the number of calendar months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.frames import add_once
from monthwise.functions.arrays import inclusive_range, non_null_positions
from monthwise.functions.months import month_label, month_number
from monthwise.operators.updates import VERSION, last_updates, usable_updates

HISTORY_TYPE = "array<struct<month: int, published_at: timestamp_ntz, update_id: bigint, value: double>>"


def get_updated_zips(feed: DataFrame) -> DataFrame:
    """Return the distinct zips that have valid updates."""
    return usable_updates(feed).select("zip").distinct()


def extend_histories(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert the feed's updates into the stored `history`, returning only the affected zips.

    A zip without a stored row gets a new one. The merge is idempotent.
    """
    entry = F.struct(
        month_number("year_month").alias("month"),
        *VERSION,
        F.col("median_value").alias("value"),
    )
    entries = F.sort_array(F.concat("arrived", F.coalesce("history", F.array())))

    def is_latest_for_month(entry: Column, i: Column) -> Column:
        return ~F.equal_null(entry["month"], F.get("entries", i + 1)["month"])

    return (
        last_updates(feed)
        .groupBy("zip")
        .agg(F.collect_list(entry).alias("arrived"))
        .join(stored, "zip", "left")
        .transform(add_once, entries=entries)
        .drop("arrived", "history")
        .transform(add_once, history=F.filter("entries", is_latest_for_month))
        .drop("entries")
    )


def rebuild_records(records: DataFrame) -> DataFrame:
    """Rebuild `start`, `target` and `changed_months` from `history` and the `original` series.

    `start` is null for a zip with no remaining values.
    """
    original_start = F.col("original.start")
    original_target = F.col("original.target")
    first_month = F.least(original_start, F.get("history", 0)["month"])
    last_month = F.greatest(
        original_start + F.array_size(original_target) - 1,
        F.element_at("history.month", -1),
    )

    def get_original_value(month: Column) -> Column:
        return F.get(original_target, month - original_start)

    def get_current_value(month: Column) -> Column:
        update = F.try_element_at("updated", month)
        return F.nvl2(update, update["value"], get_original_value(month))

    def is_changed(entry: Column) -> Column:
        return ~F.equal_null(entry["value"], get_original_value(entry["month"]))

    first_index = F.array_min("valued")
    last_index = F.array_max("valued")
    return (
        add_once(
            records,
            first=first_month,
            updated=F.map_from_arrays("history.month", "history"),
        )
        .transform(
            add_once,
            months=F.transform(
                inclusive_range(first_month, last_month), get_current_value
            ),
        )
        .transform(add_once, valued=non_null_positions("months"))
        .select(
            "zip",
            month_label(F.col("first") + first_index).alias("start"),
            F.slice("months", first_index + 1, last_index - first_index + 1).alias(
                "target"
            ),
            F.array_size(F.filter("history", is_changed)).alias("changed_months"),
            "original",
            "history",
        )
    )
