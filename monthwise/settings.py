"""Forecast timeline settings and input column specifications."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from monthwise.functions.columns import named
from monthwise.functions.months import parse_month
from monthwise.functions.spellings import HEADER_DATE_FORMATS

# Forecast quantiles, mapping column name to percentile.
QUANTILES = {"p10": 10, "p50": 50, "p90": 90}

# Input datasets for training and scoring.
CHANNELS = ("train", "test", "batch")

# Tuning trial statuses.
COMPLETED = "Completed"
FAILED = "Failed"
IN_PROGRESS = "InProgress"
STOPPED = "Stopped"


@dataclass(frozen=True)
class Timeline:
    """Training cutoff, forecast horizon and context length, in months.

    `cutoff` is the last training month, given as yyyy-MM or as any date in that month. The
    properties return month indexes.
    """

    cutoff: str = "2017-12"
    horizon: int = 36
    context: int = 145

    def __post_init__(self) -> None:
        parse_month(self.cutoff)
        if self.horizon < 1 or self.context < 1:
            raise ValueError("horizon and context must be at least one month")

    @property
    def last_train(self) -> int:
        return parse_month(self.cutoff)

    @property
    def first_context(self) -> int:
        return self.last_train - self.context + 1

    @property
    def first_forecast(self) -> int:
        return self.last_train + 1

    @property
    def last_forecast(self) -> int:
        return self.last_train + self.horizon

    @property
    def forecast_months(self) -> range:
        return range(self.first_forecast, self.last_forecast + 1)


@dataclass(frozen=True)
class PanelSpec:
    """Column names of a long panel: series key, month, target, static categories and features."""

    series: str = "zip"
    time: str = "year_month"
    target: str = "median_value"
    categories: tuple[str, ...] = ("state", "city")
    features: tuple[str, ...] = ("cnt_holidays",)

    @property
    def column_types(self) -> dict[str, str]:
        string_types = dict.fromkeys(
            (self.series, self.time, *self.categories), "string"
        )
        return string_types | dict.fromkeys((self.target, *self.features), "double")

    def standardize(self, panel: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the panel and extra columns, standardizing the key, month and target."""
        return panel.select(
            named(self.series).cast("string").alias("zip"),
            named(self.time).cast("string").alias("year_month"),
            named(self.target).cast("double").alias("median_value"),
            *map(named, self.categories + self.features + extra_columns),
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the original names of the key, month and target columns, if present."""
        renames = {
            "zip": self.series,
            "year_month": self.time,
            "median_value": self.target,
        }
        return df.toDF(*(renames.get(name, name) for name in df.columns))


@dataclass(frozen=True)
class WideSpec:
    """Layout of a wide table: key column, label columns to keep and month header formats."""

    key: str = "regionname"
    labels: tuple[str, ...] = ("city", "state")
    spellings: tuple[str, ...] = HEADER_DATE_FORMATS


TIMELINE = Timeline()
PANEL = PanelSpec()
WIDE = WideSpec()
