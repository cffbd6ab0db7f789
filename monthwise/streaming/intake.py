"""Streaming jobs that ingest and monitor the update feed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.core.execution import run_concurrently
from monthwise.core.frames import union_all
from monthwise.functions.months import month_number
from monthwise.operators import updates
from monthwise.operators.calendar import with_holiday_count
from monthwise.sources.stored_table import StoredTable
from monthwise.streaming.feed import is_new_group, flag_new_rows, with_batch_time
from monthwise.streaming.job import AggregatingJob

_ACCEPTED_COLUMNS = {
    "update_id": "bigint",
    "zip": "string",
    "year_month": "string",
    "median_value": "double",
    "cnt_holidays": "int",
    "published_at": "timestamp_ntz",
}

_WINDOW_KEYS = ["published_on", "state"]
_UPDATE_COUNTS = ["updates", "unusable", "withdrawals", "late"]
_WINDOW_COLUMNS = {
    "published_on": "date",
    "state": "string",
    **dict.fromkeys(["deliveries", *_UPDATE_COUNTS], "bigint"),
    "last_received_at": "timestamp_ntz",
}


class UpdateIntake(AggregatingJob):
    """Appends deduplicated updates to `accepted` with holiday counts, or to `quarantine`."""

    def __init__(self, spark: SparkSession, output: str, holidays: DataFrame) -> None:
        super().__init__(spark, output)
        self.holidays = holidays
        self.accepted = StoredTable(spark, f"{output}/accepted", _ACCEPTED_COLUMNS)
        self.quarantine = StoredTable(
            spark, f"{output}/quarantine", updates.UNUSABLE_COLUMNS
        )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        # Only quarantined rows need labels, so null them elsewhere to keep streaming state small.
        is_unusable = ~updates.is_usable()
        labels = {name: F.when(is_unusable, F.col(name)) for name in ("city", "state")}
        return flag_new_rows(stream_df.withColumns(labels))

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        new_df = batch_df.filter("is_new")
        usable_df = updates.usable_updates(new_df).withColumn(
            "month", month_number("year_month")
        )
        enriched_df = with_holiday_count(
            usable_df, self.holidays, null_without="median_value"
        )
        run_concurrently(
            self.spark,
            lambda: self.accepted.put(enriched_df, load_id),
            lambda: self.quarantine.put(updates.unusable_updates(new_df), load_id),
        )

    def result(self) -> DataFrame:
        return self.accepted.read()


class FeedMonitor(AggregatingJob):
    """Maintains counts of deliveries and distinct updates per day and state in `windows`.

    The streaming state holds one group per window to count deliveries, and one group per update,
    which increments its window's counts only in the batch where the update first appears.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        late_after: datetime.timedelta = datetime.timedelta(hours=24),
    ) -> None:
        super().__init__(spark, output)
        self.late_after = late_after
        self.windows = StoredTable(
            spark, f"{output}/windows", _WINDOW_COLUMNS, _WINDOW_KEYS
        )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        count_conditions = {
            "updates": F.lit(True),
            "unusable": ~updates.is_usable(),
            "withdrawals": F.isnull("median_value"),
            "late": F.col("received_at") > F.col("published_at") + self.late_after,
        }
        return (
            with_batch_time(stream_df)
            .withColumn("published_on", F.to_date("published_at"))
            .groupingSets(
                [_WINDOW_KEYS, [*_WINDOW_KEYS, "update_id"]], *_WINDOW_KEYS, "update_id"
            )
            .agg(
                F.count("*").alias("deliveries"),
                F.max("received_at").alias("last_received_at"),
                is_new_group().alias("is_new"),
                *(
                    F.bool_or(count_conditions[name]).alias(name)
                    for name in _UPDATE_COUNTS
                ),
            )
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        is_new_update = F.isnotnull("update_id") & F.col("is_new")
        increments_df = batch_df.withColumns(
            {
                name: (is_new_update & F.col(name)).cast("bigint")
                for name in _UPDATE_COUNTS
            }
        )
        stored_df = self.windows.matching(
            batch_df.filter(F.isnull("update_id")).select(*_WINDOW_KEYS)
        )
        totals_df = (
            union_all([increments_df, stored_df])
            .groupBy(*_WINDOW_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in _UPDATE_COUNTS),
                *(
                    F.max(name).alias(name)
                    for name in ("deliveries", "last_received_at")
                ),
            )
        )
        self.windows.put(totals_df, load_id)

    def result(self) -> DataFrame:
        return self.windows.read()
