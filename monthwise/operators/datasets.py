"""Per-series records for training and scoring: `start`, `target`, `cat` and `dynamic_feat`.

`train` ends at the cutoff and `test` also includes the validation months. `batch` is the scoring
input: the training target, with features that extend into the forecast horizon.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import checkpoint
from monthwise.core.frames import join_large, require_columns
from monthwise.core.skew import join_lookup, checkpoint_and_measure
from monthwise.functions.arrays import array_head, pad_with_nulls
from monthwise.functions.columns import ColumnOrName, as_column, named, quoted
from monthwise.functions.months import CADENCES, format_month, month_label
from monthwise.functions.numbers import finite_or_null, is_finite
from monthwise.operators.calendar import holiday_list
from monthwise.operators.categories import (
    CategoryIndex,
    index_column,
    train_and_full_index,
)
from monthwise.operators.profiling import summarize_panel, split_name, train_row_count
from monthwise.operators.series import (
    build_dense_series,
    filter_valid_keys,
    build_monthly_series,
    build_series_with_features,
    filter_valid_values,
)
from monthwise.settings import PANEL, TIMELINE, PanelSpec, Timeline

Channels = dict[str, DataFrame]


def split_rows(panel: DataFrame, timeline: Timeline = TIMELINE) -> dict[str, DataFrame]:
    """Split rows with valid keys: up to the cutoff (`train`), after (`validation`), all (`full`)."""
    splits = {
        "train": filter_valid_keys(panel, last=timeline.last_train),
        "validation": filter_valid_keys(panel, first=timeline.first_forecast),
        "full": filter_valid_keys(panel),
    }
    return {name: df.drop("month") for name, df in splits.items()}


def summarize_labels(
    panel: DataFrame, timeline: Timeline, categories: Sequence[str] = PANEL.categories
) -> DataFrame:
    """Return the panel summary columns needed to derive category codes and series start months."""
    summary = summarize_panel(panel, categories, timeline)
    return summary.select(
        "zip", *map(quoted, categories), "is_train", "row_count", "first_month"
    )


def _get_series_codes(
    summary: DataFrame, **encodings: tuple[CategoryIndex, Column]
) -> DataFrame:
    """Return arrays of category codes per zip, one column for each named `(index, condition)` pair.

    Each array holds the minimum code of each category among the rows matching the condition.
    """
    aggregates = []
    for name, (index, condition) in encodings.items():
        renames = {
            index_column(category): f"_{name}_{i}"
            for i, category in enumerate(index.sizes)
        }
        summary = index.apply(summary).withColumnsRenamed(renames)
        min_codes = F.array(
            *(F.min(F.when(condition, F.col(column))) for column in renames.values())
        )
        aggregates.append(min_codes.cast("array<int>").alias(name))
    return summary.groupBy("zip").agg(*aggregates)


def _build_records(
    series: DataFrame, target: ColumnOrName, cat: str, features: Iterable[ColumnOrName]
) -> DataFrame:
    return series.select(
        "zip",
        month_label("start").alias("start"),
        as_column(target).alias("target"),
        F.col(cat).alias("cat"),
        F.array(*features).cast("array<array<double>>").alias("dynamic_feat"),
    )


def encode_rows(
    panel: DataFrame,
    timeline: Timeline = TIMELINE,
    index: CategoryIndex | None = None,
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """Return rows with series start, split, category codes and the target masked after the cutoff.

    Categories are encoded with `index` if given, otherwise with one fitted on the training rows.
    """
    panel = spec.standardize(panel)
    summary = checkpoint_and_measure(summarize_labels(panel, timeline, spec.categories))
    index = index or CategoryIndex.fit(
        summary.frame, spec.categories, train_row_count()
    )
    start_months = summary.frame.groupBy("zip").agg(
        month_label(F.min("first_month")).alias("mindate")
    )
    is_train = F.col("year_month") <= format_month(timeline.last_train)
    encoded = index.apply(
        join_lookup(filter_valid_keys(panel), summary.narrowed(start_months), ["zip"])
    ).select(
        "zip",
        "year_month",
        "mindate",
        split_name(is_train).alias("split_name"),
        F.when(is_train, finite_or_null("median_value")).alias("target"),
        *map(quoted, spec.features),
        *(quoted(index_column(name)) for name in index.sizes),
    )
    return spec.restore(encoded)


def create_packed_datasets(
    panel: DataFrame,
    summary: DataFrame,
    spec: PanelSpec = PANEL,
    timeline: Timeline = TIMELINE,
) -> Channels:
    """Build records from a standardized panel, dropping missing months from the arrays.

    `summary` is the `summarize_panel` output for the spec's categories. `start` is the month of
    the series' first row, even if its value is missing, and categories are indexed separately for
    `train` and for the other channels. Array positions therefore do not map to months, and codes
    can differ between channels; `create_aligned_datasets` has neither drawback.
    """
    train_index, full_index = train_and_full_index(summary, spec.categories)
    codes = _get_series_codes(
        summary,
        train_cat=(train_index, F.col("is_train")),
        full_cat=(full_index, F.lit(True)),
    )
    series = checkpoint(
        join_large(build_series_with_features(panel, spec.features), codes, "zip")
    )
    train_months = timeline.first_forecast - F.col("start")
    array_cols = [quoted(name) for name in ("target", *spec.features)]
    target, *features = (F.array_compact(name) for name in array_cols)
    train_target, *train_features = (
        F.array_compact(array_head(name, train_months)) for name in array_cols
    )
    train_series = series.filter(train_months > 0)
    return {
        "train": _build_records(
            train_series, train_target, "train_cat", train_features
        ),
        "test": _build_records(series, target, "full_cat", features),
        "batch": _build_records(series, train_target, "full_cat", features),
    }


def create_aligned_datasets(
    panel: DataFrame,
    holidays: DataFrame,
    timeline: Timeline = TIMELINE,
    spec: PanelSpec = PANEL,
) -> Channels:
    """Build records whose array positions map to consecutive months.

    Each series starts at its first observation, missing months are null, the feature comes from
    the holiday calendar, and all channels share one category index fitted on the training rows.
    """
    panel = replace(spec, features=()).standardize(panel)
    summary = checkpoint(summarize_labels(panel, timeline, spec.categories))
    index = CategoryIndex.fit(summary, spec.categories, train_row_count())
    start = F.col("start")
    end = timeline.last_forecast
    total_months = end + 1 - start
    train_months = timeline.first_forecast - start
    series = checkpoint(
        build_monthly_series(panel, last=end)
        .transform(
            join_large, _get_series_codes(summary, cat=(index, F.lit(True))), "zip"
        )
        .withColumn("target", pad_with_nulls("target", total_months))
        .withColumn(
            "feature", F.slice(holiday_list(holidays, 0, end), start + 1, total_months)
        )
    )
    train_series = series.filter(train_months > 0)
    train_target = array_head("target", train_months)
    return {
        "train": _build_records(
            train_series, train_target, "cat", [array_head("feature", train_months)]
        ),
        "test": _build_records(series, "target", "cat", ["feature"]),
        "batch": _build_records(train_series, train_target, "cat", ["feature"]),
    }


def move_cutoff_to_last_observation(
    panel: DataFrame, timeline: Timeline = TIMELINE
) -> Timeline:
    """Return the timeline with its cutoff at the latest observed month, or unchanged if none."""
    latest_month = filter_valid_values(panel).select(F.max("month")).first()[0]
    return (
        timeline
        if latest_month is None
        else replace(timeline, cutoff=format_month(latest_month))
    )


def create_future_records(
    panel: DataFrame, holidays: DataFrame, timeline: Timeline
) -> DataFrame:
    """Build scoring records from each series' context window ending at the cutoff.

    The holiday feature extends one forecast horizon beyond the target.
    """
    start = F.col("start")
    context_start = max(timeline.first_context, 0)
    end = timeline.last_forecast
    feature = F.slice(
        holiday_list(holidays, context_start, end),
        start - context_start + 1,
        end + 1 - start,
    )
    return build_monthly_series(panel, context_start, timeline.last_train).select(
        "zip",
        month_label(start).alias("start"),
        F.lit(format_month(timeline.first_forecast)).alias("forecast_start"),
        pad_with_nulls("target", timeline.first_forecast - start).alias("target"),
        F.array(feature).alias("dynamic_feat"),
    )


def aggregate_events_to_series(
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    target: str,
    cadence: str = "day",
    categories: Sequence[str] = (),
) -> DataFrame:
    """Aggregate a raw event log into one record per series, summing `target` per period.

    `cadence` must be one of `CADENCES`. `categories` is the subset of `key_cols` to index by
    frequency and include in `cat`.
    """
    require_columns(events.columns, [*key_cols, time_col, target], "the event log")
    require_columns(key_cols, categories, "the series key")
    if cadence not in CADENCES:
        raise ValueError(f"cadence must be one of {', '.join(CADENCES)}")
    to_period, period_start = CADENCES[cadence]
    quoted_keys = [quoted(name) for name in key_cols]
    is_valid = is_finite(named(target))
    for name in (*key_cols, time_col):
        is_valid &= named(name).isNotNull()
    valid_events = events.filter(is_valid).select(
        *quoted_keys,
        to_period(named(time_col).cast("date")).alias("period"),
        named(target).cast("double").alias("target"),
    )
    records = build_dense_series(
        valid_events, key_cols, ["target"], period="period", combine="sum"
    )
    if categories:
        records = CategoryIndex.fit(valid_events, categories).apply(records)
    codes = F.array(*(named(index_column(name)) for name in categories))
    return records.select(
        *quoted_keys,
        period_start(F.col("start")).alias("start"),
        "target",
        codes.cast("array<int>").alias("cat"),
    )
