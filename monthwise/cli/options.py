"""Shared CLI options, and loaders for the tables and settings they specify."""

from __future__ import annotations

import json
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from monthwise.functions.months import CADENCES
from monthwise.models.registry import FAMILIES
from monthwise.models.search import Range
from monthwise.operators.calendar import monthly_calendar
from monthwise.operators.predictions import OUTPUT_SUFFIX
from monthwise.queries import catalog
from monthwise.settings import (
    CHANNELS,
    PANEL,
    TIMELINE,
    WIDE,
    PanelSpec,
    Timeline,
    WideSpec,
)
from monthwise.sources import files
from monthwise.sources.tables import read_parquet


def parse_setting(text: str) -> tuple[str, float]:
    """Parse NAME=NUMBER into a (name, value) pair."""
    name, _, number = text.partition("=")
    try:
        return name, json.loads(number)
    except ValueError:
        raise ArgumentTypeError(f"expected NAME=NUMBER, not {text}") from None


def parse_range(text: str) -> tuple[str, Range]:
    """Parse NAME=LOW:HIGH[:log] into a (name, range) pair. Integer bounds give an integer range."""
    name, _, bounds = text.partition("=")
    try:
        low, high = map(json.loads, bounds.removesuffix(":log").split(":"))
    except ValueError:
        raise ArgumentTypeError(f"expected NAME=LOW:HIGH[:log], not {text}") from None
    is_integer = isinstance(low, int) and isinstance(high, int)
    return name, Range(low, high, is_integer, logarithmic=bounds.endswith(":log"))


def _path_option(help_text: str) -> dict[str, Any]:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _option_with_default(help_text: str, default: Any, **kwargs: Any) -> dict[str, Any]:
    return {"default": default, "help": f"{help_text} (default: %(default)s)", **kwargs}


OPTIONS: dict[str, dict[str, Any]] = {
    "--wide": _path_option("wide CSV with a column per month"),
    "--holidays": _path_option("calendar CSV with a date and holiday_name"),
    "--calendar": _path_option(
        "CSV with the time column and the features, also of coming months"
    ),
    "--releases": _path_option(
        "folder of wide CSV files, each with its release date in its path"
    ),
    "--panel": _path_option("long panel CSV"),
    "--records": _path_option("folder with a JSON-lines folder per channel"),
    "--predictions": _path_option("folder of the scorer's output files"),
    "--events": _path_option("Parquet event log"),
    "--updates": _path_option("Parquet table of value updates"),
    "--forecasts": _path_option("Parquet table of the trials' forecasts"),
    "--trial-table": _path_option("Parquet table of the tuning trials"),
    "--feed": _path_option(
        "folder in which Parquet files of updates, or the scorer's files, land"
    ),
    "--index": _path_option(
        "saved category index; by default one is fitted on the training rows"
    ),
    "--model": _path_option("saved model; by default the seasonal baseline scores"),
    "--data": _path_option("folder of Parquet tables"),
    "--output": _path_option("folder to write to"),
    "--files": {
        "type": int,
        "help": "number of files per data set (default: one per task)",
    },
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks inside quoted panel fields",
    },
    "--cutoff": _option_with_default("last training month", TIMELINE.cutoff),
    "--horizon": _option_with_default("months to forecast", TIMELINE.horizon, type=int),
    "--context": _option_with_default(
        "months to look back", TIMELINE.context, type=int
    ),
    "--series": _option_with_default("column that names the series", PANEL.series),
    "--time": _option_with_default("time column", PANEL.time),
    "--target": _option_with_default("column to forecast", PANEL.target),
    "--categories": _option_with_default(
        "static label columns", PANEL.categories, nargs="*"
    ),
    "--features": _option_with_default(
        "dynamic feature columns", PANEL.features, nargs="*"
    ),
    "--wide-key": _option_with_default(
        "column of the wide file that holds the zip", WIDE.key
    ),
    "--labels": _option_with_default(
        "columns of the wide file to keep", WIDE.labels, nargs="*"
    ),
    "--spellings": {
        "nargs": "+",
        "help": "accepted forms of dates, such as yyyy-M or M/d/yyyy",
    },
    "--key": {
        "required": True,
        "nargs": "+",
        "help": "columns that together name a series",
    },
    "--encode": _option_with_default(
        "key columns whose codes go into cat", (), nargs="*"
    ),
    "--cadence": _option_with_default("length of a period", "day", choices=CADENCES),
    "--channels": {
        "nargs": "+",
        "choices": CHANNELS,
        "help": "channels to score (default: batch) or to load (default: all)",
    },
    "--suffix": _option_with_default(
        "ending of the files that hold predictions", OUTPUT_SUFFIX
    ),
    "--family": _option_with_default("kind of model", "ridge", choices=FAMILIES),
    "--set": _option_with_default(
        "fixed settings", [], nargs="+", type=parse_setting, metavar="NAME=NUMBER"
    ),
    "--ranges": {
        "default": [],
        "nargs": "+",
        "type": parse_range,
        "metavar": "NAME=LOW:HIGH[:log]",
        "help": "settings to search (default: the family's own ranges)",
    },
    "--trials": _option_with_default("number of trials", 4, type=int),
    "--parallel": _option_with_default("trials to run at a time", 2, type=int),
    "--batches": _option_with_default(
        "number of loads to cut the input into", 1, type=int
    ),
    "--restart": {"action": "store_true", "help": "run finished stages again"},
    "--every": {
        "help": "keep running at an interval such as '10 minutes' (default: catch up)"
    },
    "--files-per-batch": {"type": int, "help": "most feed files in one batch"},
    "--rows": _option_with_default(
        "rows to show if there is no --output", 20, type=int
    ),
    "name": {"choices": catalog(), "metavar": "NAME", "help": "one of: %(choices)s"},
}

TIMELINE_OPTIONS = ("--cutoff", "--horizon", "--context")
CELL_OPTIONS = ("--series", "--time", "--target", "--categories")
SPEC_OPTIONS = (*CELL_OPTIONS, "--features")
SEARCH_OPTIONS = ("--family", "--set", "--ranges", "--trials")
PANEL_OPTIONS = ("--panel", "--multiline")
STREAM_OPTIONS = ("--feed", "--output", "--every", "--files-per-batch")


@dataclass(frozen=True)
class Inputs:
    """Loads the input tables and settings specified by a command's options."""

    spark: SparkSession
    options: Namespace

    def timeline(self) -> Timeline:
        return Timeline(self.options.cutoff, self.options.horizon, self.options.context)

    def spec(self) -> PanelSpec:
        opts = self.options
        labels, features = (
            tuple(getattr(opts, name, ())) for name in ("categories", "features")
        )
        return PanelSpec(opts.series, opts.time, opts.target, labels, features)

    def wide(self, spec: WideSpec = WIDE) -> DataFrame:
        return self._read(
            self.options.wide, None, partial(files.read_wide_csv, spec=spec)
        )

    def calendar(self) -> DataFrame:
        """Read monthly features from a calendar table, or derive them from holiday counts."""
        if bool(self.options.calendar) == bool(self.options.holidays):
            raise ValueError("give either --calendar or --holidays")
        if self.options.holidays:
            return monthly_calendar(self.holidays(), self.options.time)
        return self._read(self.options.calendar, None, files.read_text_csv)

    def holidays(self) -> DataFrame:
        return self._read(self.options.holidays, "holidays", files.read_calendar_csv)

    def release_lines(self) -> DataFrame:
        return self._read(
            self.options.releases, "region_csv_lines", files.read_release_lines
        )

    def panel(self, spec: PanelSpec = PANEL) -> DataFrame:
        reader = partial(
            files.read_panel_csv, spec=spec, multiline=self.options.multiline
        )
        return self._read(
            self.options.panel, "zip_months" if spec == PANEL else None, reader
        )

    def records(self, *channels: str) -> DataFrame:
        reader = partial(files.read_records, channels=channels)
        records = self._read(self.options.records, "series_records", reader)
        return records.filter(records["channel"].isin(*channels))

    def prediction_lines(self) -> DataFrame:
        reader = partial(files.read_lines, pattern=f"*{self.options.suffix}")
        return self._read(self.options.predictions, "forecast_lines", reader)

    def updates(self, spec: PanelSpec = PANEL) -> DataFrame:
        table = "value_updates" if spec == PANEL else None
        return read_parquet(self.spark, self.options.updates, table)

    def forecasts(self) -> DataFrame:
        return read_parquet(self.spark, self.options.forecasts, "trial_forecasts")

    def trials(self) -> DataFrame:
        return read_parquet(self.spark, self.options.trial_table, "tuning_trials")

    def _read(
        self,
        path: str,
        table: str | None,
        text_reader: Callable[[SparkSession, str], DataFrame],
    ) -> DataFrame:
        if path.rstrip("/").endswith(".parquet"):
            return read_parquet(self.spark, path, table)
        return text_reader(self.spark, path)
