"""Streaming jobs that maintain one row per zip, recomputed from the zip's update history."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.core.frames import add_once
from monthwise.functions.arrays import inclusive_range
from monthwise.functions.months import MONTHS_PER_YEAR, month_label
from monthwise.functions.seasonal import seasonal_path
from monthwise.operators import histories
from monthwise.operators.baseline import with_changes, with_shifts
from monthwise.settings import TIMELINE, Timeline
from monthwise.sources.stored_table import StoredTable
from monthwise.streaming.job import StreamJob


class _PerZipJob(StreamJob):
    """Upserts into `series` only the zips affected by each micro-batch.

    History and derived columns share a row, so one atomic load keeps them consistent.
    """

    derived: ClassVar[dict[str, str]]

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        state_columns = {"has_values": "boolean", "history": histories.HISTORY_TYPE}
        columns = {"zip": "string", **self.derived, **state_columns}
        self.table = StoredTable(spark, f"{output}/series", columns, ["zip"])

    @abstractmethod
    def derive(self, zips_df: DataFrame) -> DataFrame:
        """Add columns derived from `valued` (history entries with values) and `newest` (the last)."""

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        stored_df = self.table.matching(
            histories.get_updated_zips(batch_df), ["history"]
        )
        non_null_entries = F.filter("history", lambda entry: entry["value"].isNotNull())
        zips_df = (
            add_once(
                histories.extend_histories(batch_df, stored_df), valued=non_null_entries
            )
            .withColumn("newest", F.try_element_at("valued", F.lit(-1)))
            .withColumn("has_values", F.isnotnull("newest"))
        )
        self.table.put(self.derive(zips_df), load_id)

    def result(self) -> DataFrame:
        return (
            self.table.read([*self.derived, "has_values"])
            .filter("has_values")
            .drop("has_values")
        )


class LatestValues(_PerZipJob):
    """Tracks each zip's latest non-null monthly value, reverting to the prior one on withdrawal."""

    derived = {
        "year_month": "string",
        "median_value": "double",
        "update_id": "bigint",
        "months": "int",
    }

    def derive(self, zips_df: DataFrame) -> DataFrame:
        return zips_df.withColumns(
            {
                "year_month": month_label("newest.month"),
                "median_value": F.col("newest.value"),
                "update_id": F.col("newest.update_id"),
                "months": F.array_size("valued"),
            }
        )


class RollingForecast(_PerZipJob):
    """Maintains a seasonal baseline forecast for the months after each zip's latest value."""

    derived = {"last_month": "string", "drift": "double", "forecast": "array<double>"}

    def __init__(
        self, spark: SparkSession, output: str, timeline: Timeline = TIMELINE
    ) -> None:
        super().__init__(spark, output)
        self.timeline = timeline

    def derive(self, zips_df: DataFrame) -> DataFrame:
        context = self.timeline.context
        horizon = self.timeline.horizon
        last_month = F.col("newest.month")
        first_month = F.greatest(
            last_month - (context + MONTHS_PER_YEAR), F.get("valued.month", 0)
        )
        target = F.transform(
            inclusive_range(first_month, last_month),
            lambda month: F.try_element_at("by_month", month),
        )
        return (
            add_once(
                zips_df, by_month=F.map_from_arrays("valued.month", "valued.value")
            )
            .transform(add_once, target=target, origin=last_month - first_month)
            .transform(with_changes, MONTHS_PER_YEAR)
            .transform(with_shifts, context, drift=50)
            .withColumn("last_month", month_label(last_month))
            .withColumn(
                "forecast",
                seasonal_path("target", "origin", MONTHS_PER_YEAR, "drift", horizon),
            )
        )
