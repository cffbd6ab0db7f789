"""Streaming jobs that ingest scorer output and alert on prediction interval breaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.core.execution import cached, run_concurrently
from monthwise.core.frames import get_latest_per_key
from monthwise.core.skew import join_lookup, checkpoint_and_measure
from monthwise.functions.arrays import array_head
from monthwise.functions.numbers import is_finite
from monthwise.operators import predictions, updates
from monthwise.settings import TIMELINE, Timeline
from monthwise.sources.files import with_line_numbers
from monthwise.sources.stored_table import StoredTable
from monthwise.sources.tables import TABLE_COLUMNS
from monthwise.streaming.feed import flag_new_rows
from monthwise.streaming.job import AggregatingJob, StreamJob

_ALERT_COLUMNS = {
    "update_id": "bigint",
    "zip": "string",
    "year_month": "string",
    "median_value": "double",
    "trial_id": "bigint",
    "p10": "double",
    "p90": "double",
    "side": "string",
}
_DATED_FORECAST_COLUMNS = {
    "zip": "string",
    "months": "array<struct<month_of: date, predicted: double>>",
    "file_name": "string",
    "line_no": "bigint",
}
_INVALID_LINE_COLUMNS = {**TABLE_COLUMNS["forecast_lines"], "reason": "string"}


class IntervalAlerts(AggregatingJob):
    """Appends one row to `alerts` per distinct update outside its zip's latest p10-p90 interval."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        forecasts: DataFrame,
        timeline: Timeline = TIMELINE,
    ) -> None:
        super().__init__(spark, output)
        self.timeline = timeline
        intervals = forecasts.filter(F.isnotnull("zip")).drop("p50")
        self.intervals = checkpoint_and_measure(
            get_latest_per_key(intervals, ["zip"], ["forecast_id"])
        )
        self.alerts = StoredTable(spark, f"{output}/alerts", _ALERT_COLUMNS)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        actuals = predictions.filter_to_horizon(
            stream.filter(is_finite("median_value")), self.timeline
        )
        return flag_new_rows(actuals.select(*updates.CELL_COLUMNS, "position"))

    def apply(self, batch: DataFrame, load_name: str) -> None:
        value = F.col("median_value")
        low = F.col("p10")
        high = F.col("p90")
        breaches = (
            join_lookup(batch.filter("is_new"), self.intervals, ["zip"], "inner")
            .withColumns(
                {"p10": F.get(low, "position"), "p90": F.get(high, "position")}
            )
            .filter(
                is_finite(low)
                & is_finite(high)
                & (low <= high)
                & ~value.between(low, high)
            )
            .withColumn("side", F.when(value < low, "below").otherwise("above"))
        )
        self.alerts.put(breaches, load_name)

    def result(self) -> DataFrame:
        return self.alerts.read()


class ScorerOutput(StreamJob):
    """Upserts each zip's monthly medians to `forecasts` and appends invalid lines to `quarantine`.

    A zip's months are nested in one row, so rescoring it replaces all of them atomically.
    """

    def __init__(
        self, spark: SparkSession, output: str, timeline: Timeline = TIMELINE
    ) -> None:
        super().__init__(spark, output)
        self.timeline = timeline
        self.forecasts = StoredTable(
            spark, f"{output}/forecasts", _DATED_FORECAST_COLUMNS, ["zip"]
        )
        self.quarantine = StoredTable(
            spark, f"{output}/quarantine", _INVALID_LINE_COLUMNS
        )

    def apply(self, batch: DataFrame, load_name: str) -> None:
        version_cols = ["file_name", "line_no"]
        monthly_medians = F.transform(
            array_head("median", self.timeline.horizon), self._dated
        )
        with cached(predictions.classify_lines(batch)) as parsed_df:
            valid_df = predictions.filter_valid_lines(parsed_df)
            latest_df = get_latest_per_key(valid_df, ["zip"], version_cols).withColumn(
                "months", monthly_medians
            )
            run_concurrently(
                self.spark,
                lambda: self.forecasts.put_newer(latest_df, version_cols, load_name),
                lambda: self.quarantine.put(
                    predictions.unusable_lines(parsed_df), load_name
                ),
            )

    def result(self) -> DataFrame:
        return self.forecasts.read().select(
            "zip", F.inline("months"), "file_name", "line_no"
        )

    def _dated(self, value: Column, position: Column) -> Column:
        forecast_month = predictions.forecast_date(self.timeline, position)
        return F.struct(forecast_month.alias("month_of"), value.alias("predicted"))


class ScorerFileJob(ScorerOutput):
    """A `ScorerOutput` that ingests the scorer's raw text files from `read_line_feed`."""

    def apply(self, batch: DataFrame, load_name: str) -> None:
        super().apply(
            with_line_numbers(batch).select(*TABLE_COLUMNS["forecast_lines"]), load_name
        )
