"""A streaming job that updates each trial's monthly error metrics as actuals arrive.

Each batch adds the errors of its values and retracts those of the values they supersede.
Subtracting a corrected outlier from a single floating-point sum would leave a rounding error as
large as typical forecast errors. Sums are therefore binned by order of magnitude, and empty bins
are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.core.execution import cached
from monthwise.functions.metrics import pooled_mean
from monthwise.functions.numbers import finite_or_null
from monthwise.operators.predictions import filter_to_horizon
from monthwise.operators.trials import get_latest_forecasts
from monthwise.operators.updates import CELL, CELL_COLUMNS, VERSION, last_updates
from monthwise.settings import TIMELINE, Timeline
from monthwise.sources.stored_table import StoredTable
from monthwise.streaming.job import StreamJob

_KEY_COLUMNS = ["year_month", "trial_id"]
_SUM_COLUMNS = ["pairs", "absolute", "squared"]
_ERROR_COLUMNS = {
    "trial_id": "bigint",
    "year_month": "string",
    "pairs": "bigint",
    "rmse": "double",
    "mae": "double",
    "sums": "array<struct<magnitude: double, pairs: bigint, absolute: double, squared: double>>",
}


def _get_changed_values(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return updates that are new or supersede a stored row, each with its `previous` value."""
    versions = existing_df.select(
        *CELL, F.struct(*VERSION).alias("held"), F.col("median_value").alias("previous")
    )
    is_newer = F.isnull("held") | (F.struct(*VERSION) > F.col("held"))
    return incoming_df.join(versions, CELL, "left").filter(is_newer).drop("held")


def _compute_error_deltas(
    changes: DataFrame, forecasts: DataFrame, timeline: Timeline
) -> DataFrame:
    """Compute per-trial deltas that add each new value's error and retract the previous one's."""
    signed_values = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("median_value").alias("actual")),
        F.struct(F.lit(-1).alias("sign"), F.col("previous").alias("actual")),
    )
    sign = F.col("sign")
    abs_error = F.abs(F.col("predicted") - F.col("actual"))
    return (
        filter_to_horizon(changes, timeline)
        .join(forecasts, "zip")
        .withColumn("predicted", finite_or_null(F.get("p50", "position")))
        .select(*_KEY_COLUMNS, "predicted", F.inline(signed_values))
        .filter(abs_error.isNotNull())
        .select(
            *_KEY_COLUMNS,
            F.rint(F.log10(abs_error)).alias("magnitude"),
            sign.alias("pairs"),
            (sign * abs_error).alias("absolute"),
            (sign * abs_error * abs_error).alias("squared"),
        )
    )


def _scores(error_terms: DataFrame) -> DataFrame:
    """Aggregate existing sums and their deltas into rows of the error table."""
    sums = error_terms.groupBy(*_KEY_COLUMNS, "magnitude").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    non_empty_bin = F.when(F.col("pairs") > 0, F.struct("magnitude", *_SUM_COLUMNS))
    return sums.groupBy(*_KEY_COLUMNS).agg(
        F.sum("pairs").alias("pairs"),
        F.sqrt(pooled_mean(non_empty_bin["squared"], "pairs")).alias("rmse"),
        pooled_mean(non_empty_bin["absolute"], "pairs").alias("mae"),
        # The list is bounded: at most one entry per order of magnitude.
        F.collect_list(non_empty_bin).alias("sums"),
    )


class ForecastErrors(StreamJob):
    """Maintains the latest values in `actuals` and each trial's monthly error in `errors`.

    The first run in an output folder stores `forecasts`; later runs reuse that snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        forecasts: DataFrame,
        timeline: Timeline = TIMELINE,
    ) -> None:
        super().__init__(spark, output)
        self.timeline = timeline
        latest_df = get_latest_forecasts(forecasts, timeline=timeline)
        columns = dict(latest_df.dtypes)
        self.forecasts = StoredTable(
            spark, f"{output}/forecasts", columns, ["zip", "trial_id"]
        )
        self.forecasts.put(latest_df, "initial")
        self.actuals = StoredTable(spark, f"{output}/actuals", CELL_COLUMNS, CELL)
        self.errors = StoredTable(
            spark, f"{output}/errors", _ERROR_COLUMNS, _KEY_COLUMNS
        )

    def apply(self, batch: DataFrame, load_name: str) -> None:
        incoming_df = last_updates(filter_to_horizon(batch, self.timeline))
        existing_df = self.actuals.matching(incoming_df.select(*CELL))
        with cached(_get_changed_values(incoming_df, existing_df)) as changes:
            existing_sums = self.errors.matching(
                changes.select("year_month").distinct(), ["sums"]
            )
            forecasts = self.forecasts.matching(changes.select("zip").distinct())
            deltas = _compute_error_deltas(changes, forecasts, self.timeline)
            error_terms = deltas.unionByName(
                existing_sums.select(*_KEY_COLUMNS, F.inline("sums"))
            )
            # Write errors first, so a replay after failing between the writes sees the same changes.
            self.errors.put(_scores(error_terms), load_name)
            self.actuals.put(changes, load_name)

    def result(self) -> DataFrame:
        metrics = ["pairs", "rmse", "mae"]
        return (
            self.errors.read(metrics)
            .filter("pairs > 0")
            .select("trial_id", "year_month", *metrics)
        )
