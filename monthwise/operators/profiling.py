"""Previews and exact summaries of the long panel.

The summaries are built from a pre-aggregated table with a few rows per zip. It stores sets of
months as bitmasks, which deduplicates months and avoids a distinct count over the panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import checkpoint
from monthwise.core.frames import (
    aggregate_levels,
    create_literal_df,
    explode_positions,
    union_all,
)
from monthwise.functions.columns import quoted
from monthwise.functions.metrics import pooled_mean
from monthwise.functions.months import month_label
from monthwise.functions.numbers import is_finite
from monthwise.operators.series import filter_valid_keys
from monthwise.settings import TIMELINE, Timeline
from monthwise.sources.tables import TABLE_COLUMNS

_PREVIEW_ORDER = ["year_month", "zip", "city", "state", "median_value", "cnt_holidays"]
_SPAN_MONTHS = 64


def _collect_first_rows(panel: DataFrame, count: int, ascending: bool) -> DataFrame:
    """Collect the first `count` rows in the given sort order into an ascending array, `shown`."""
    top_rows = panel.orderBy(_PREVIEW_ORDER, ascending=ascending).limit(count)
    return top_rows.select(
        F.sort_array(F.collect_list(F.struct(*_PREVIEW_ORDER))).alias("shown")
    )


def build_previews(
    panel: DataFrame,
    month: str = "2020-02",
    head_tail_limit: int = 5,
    month_limit: int = 10,
) -> DataFrame:
    """Return the panel's first rows, its last rows and the first rows of one month.

    Sorting by every column makes the previews deterministic. The first n rows fall within the
    first n distinct months, so only the month column needs a full scan.
    """
    year_month = F.col("year_month")
    months = checkpoint(panel.select("year_month").distinct())

    def collect_head_or_tail(ascending: bool) -> DataFrame:
        top_months = (
            months.orderBy(year_month, ascending=ascending)
            .limit(head_tail_limit)
            .collect()
        )
        labels = [label for (label,) in top_months if label is not None]
        candidates = panel.filter(year_month.isin(labels) | year_month.isNull())
        return _collect_first_rows(candidates, head_tail_limit, ascending)

    previews = {
        "head": collect_head_or_tail(ascending=True),
        "tail": collect_head_or_tail(ascending=False),
        "month": _collect_first_rows(
            panel.filter(year_month == month), month_limit, ascending=True
        ),
    }
    combined = union_all(
        df.withColumn("preview", F.lit(name)) for name, df in previews.items()
    )
    return explode_positions(combined, "shown").select(
        "preview",
        (F.col("position") + 1).alias("row_no"),
        *(f"value.{column}" for column in TABLE_COLUMNS["zip_months"]),
    )


def summarize_panel(
    panel: DataFrame, labels: Sequence[str] = (), timeline: Timeline = TIMELINE
) -> DataFrame:
    """Aggregate rows with valid keys by zip, labels and 64-month `span`.

    Spans are aligned to the cutoff, so each is entirely in training (`is_train`) or after it.
    `months` is a bitmask of the months with a row, and `observed` of those with a finite value.
    """
    month = F.col("month")
    value = F.col("median_value")
    offset = month - timeline.first_forecast
    month_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(offset, _SPAN_MONTHS)
    )
    is_observed = is_finite(value)
    return (
        filter_valid_keys(panel)
        .groupBy(
            "zip", *map(quoted, labels), F.floor(offset / _SPAN_MONTHS).alias("span")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.bit_or(month_bit).alias("months"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            F.count_if(is_observed).alias("value_count"),
            F.sum(F.when(is_observed, value)).alias("value_sum"),
            F.bit_or(F.when(is_observed, month_bit)).alias("observed"),
            F.min(F.when(is_observed, month)).alias("first_observed"),
            F.max(F.when(is_observed, month)).alias("last_observed"),
        )
        .withColumn("is_train", F.col("span") < 0)
    )


def train_row_count() -> Column:
    """Return the number of training rows aggregated into a `summarize_panel` row."""
    return F.when(F.col("is_train"), F.col("row_count")).otherwise(0)


def split_name(is_train: Column) -> Column:
    """Return the split label, `train` or `validation`."""
    return F.when(is_train, "train").otherwise("validation")


def summarize_splits(summary: DataFrame) -> DataFrame:
    """Compute counts, date range and mean target for the training, validation and full data.

    The summary is grouped by zip and by span in one pass. Distinct zip and month counts are
    derived from those groups.
    """
    splits = F.explode(F.array(split_name(F.col("is_train")), F.lit("full")))
    groups = aggregate_levels(
        summary.withColumn("split_name", splits),
        "level",
        {"zip": ["split_name", "zip"], "span": ["split_name", "span"]},
        F.bit_count(F.bit_or("months")).alias("months"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "value_count", "value_sum")
        ),
    )
    split_rows = ({"split_name": name} for name in ("train", "validation", "full"))
    placeholders = create_literal_df(
        summary.sparkSession, split_rows, "split_name string"
    )

    def get_span_metric(name: str) -> Column:
        return F.when(F.col("level") == "span", F.col(name))

    return (
        union_all([groups, placeholders])
        .groupBy("split_name")
        .agg(
            F.zeroifnull(F.sum(get_span_metric("row_count"))).alias("row_count"),
            F.count("zip").alias("zips"),
            F.zeroifnull(F.sum(get_span_metric("months"))).alias("months"),
            month_label(F.min("first_month")).alias("first_month"),
            month_label(F.max("last_month")).alias("last_month"),
            pooled_mean(
                get_span_metric("value_sum"), get_span_metric("value_count")
            ).alias("mean_target"),
        )
    )


def count_duplicates(summary: DataFrame) -> int:
    """Count duplicate rows by (zip, month), excluding the first occurrence of each key."""
    duplicate_count = F.sum("row_count") - F.bit_count(F.bit_or("months"))
    spans = summary.groupBy("zip", "span").agg(duplicate_count.alias("surplus"))
    return spans.select(F.zeroifnull(F.sum("surplus"))).first()[0]


def summarize_observed_months(
    panel: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Return each zip's first month, observed date range and observed month count per split."""

    def count_months(in_split: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(in_split, F.bit_count("observed")))).cast(
            "int"
        )

    return (
        summarize_panel(panel, timeline=timeline)
        .groupBy("zip")
        .agg(
            F.min("first_month").alias("first_month"),
            F.min("first_observed").alias("first_observed"),
            F.max("last_observed").alias("last_observed"),
            count_months(F.col("is_train")).alias("train_months"),
            count_months(~F.col("is_train")).alias("validation_months"),
        )
    )


def compute_coverage(panel: DataFrame, timeline: Timeline = TIMELINE) -> DataFrame:
    """Count each series' missing months before its first observation and between observations."""
    first = F.col("first_observed")
    last = F.col("last_observed")
    observed_count = F.col("train_months") + F.col("validation_months")
    return summarize_observed_months(panel, timeline).select(
        "zip",
        month_label("first_month").alias("mindate"),
        month_label(first).alias("first_observed"),
        month_label(last).alias("last_observed"),
        (first - F.col("first_month")).alias("late_by"),
        (last - first + 1 - observed_count).alias("missing_inside"),
        "train_months",
        "validation_months",
    )


def compute_context_budget(
    panel: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Compute training length statistics and the maximum context length that the mean allows.

    The exact median stores one count per distinct length, so its memory use is bounded by the
    number of months.
    """
    length = F.col("train_months")
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY train_months)")
    max_context = F.floor(F.avg(length)).cast("int") - timeline.horizon
    return (
        summarize_observed_months(panel, timeline)
        .filter(length > 0)
        .select(
            F.count("*").alias("zips"),
            F.min(length).alias("min_length"),
            median.cast("int").alias("median_length"),
            F.avg(length).alias("mean_length"),
            F.max(length).alias("max_length"),
            F.when(max_context < 0, 0).otherwise(max_context).alias("max_context"),
            F.count_if(length >= timeline.context + timeline.horizon).alias(
                "long_enough"
            ),
        )
    )
