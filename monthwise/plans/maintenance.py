"""Jobs that incrementally update stored tables. All are safe to interrupt and rerun at any point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import run_concurrently
from monthwise.core.frames import split_by_time_range, get_latest_per_key
from monthwise.functions.months import month_label, month_number
from monthwise.operators import histories, updates
from monthwise.operators.predictions import forecast_date
from monthwise.operators.series import build_monthly_series, get_observations
from monthwise.operators.trials import validate_forecasts, quantile_months
from monthwise.plans.job import JobResult, finish_job
from monthwise.settings import QUANTILES, TIMELINE, Timeline
from monthwise.sources.stored_table import StoredTable
from monthwise.sources.tables import TABLE_COLUMNS

_RECORD_COLUMNS = {
    "zip": "string",
    "start": "string",
    "target": "array<double>",
    "changed_months": "int",
    "original": "struct<start: int, target: array<double>>",
    "history": histories.HISTORY_TYPE,
}
_SERVING_COLUMNS = {**TABLE_COLUMNS["trial_forecasts"], "started_at": "timestamp_ntz"}
_UNPUBLISHED_COLUMNS = {
    "forecast_id": "bigint",
    "trial_id": "bigint",
    "zip": "string",
    "reason": "string",
}


def upsert_panel(
    panel: DataFrame, feed: DataFrame, output: str, batches: int = 3
) -> JobResult:
    """Load the panel's observations into the `panel` table once, then upsert the change feed.

    The feed is split into `batches` batches by arrival time, and invalid updates are written to
    `quarantine`. A delete is stored as a tombstone (a row with a null value), which takes
    precedence over any older update that arrives late.
    """
    spark = panel.sparkSession
    table = StoredTable(
        spark,
        f"{output}/panel",
        updates.CELL_COLUMNS,
        updates.CELL,
        count_initial=panel.count,
    )
    quarantine = StoredTable(
        spark, f"{output}/quarantine", updates.UNUSABLE_COLUMNS, ["update_id"]
    )
    initial_rows = get_observations(panel).select(
        "zip",
        month_label("month").alias("year_month"),
        F.col("value").alias("median_value"),
    )
    feed_batches, _, _ = run_concurrently(
        spark,
        lambda: split_by_time_range(feed, "received_at", batches),
        lambda: quarantine.put(updates.unusable_updates(feed).distinct()),
        lambda: table.put(initial_rows, "initial"),
    )
    for batch in feed_batches:
        table.put_newer(updates.last_updates(batch), updates.VERSION)
    current = table.read(["median_value", "update_id"]).filter(
        F.isnotnull("median_value")
    )
    return finish_job(current, output, panel=table.folder, batches=len(feed_batches))


def refresh_records(panel: DataFrame, feed: DataFrame, output: str) -> JobResult:
    """Load one record per zip into `records` once, then rebuild those affected by the change feed.

    An updated record also stores its `original` series and its update `history`, so later feeds
    can be applied without the panel or the earlier feeds.
    """
    table = StoredTable(
        panel.sparkSession, f"{output}/records", _RECORD_COLUMNS, ["zip"]
    )
    initial_cols = {"start": month_label("start"), "changed_months": F.lit(0)}
    table.put(build_monthly_series(panel).withColumns(initial_cols), "initial")

    stored_series = F.struct(month_number("start").alias("start"), "target")
    existing = table.matching(histories.get_updated_zips(feed)).select(
        "zip", "history", F.nvl2("history", "original", stored_series).alias("original")
    )
    table.put(histories.rebuild_records(histories.extend_histories(feed, existing)))
    current = table.read(["start", "target", "changed_months"]).filter(
        F.isnotnull("start")
    )
    return finish_job(current, output, records=table.folder)


def publish_forecasts(
    forecasts: DataFrame,
    trials: DataFrame,
    output: str,
    loads: int = 2,
    timeline: Timeline = TIMELINE,
) -> JobResult:
    """Upsert each zip's latest valid forecast into `serving`, and write invalid ones to `quarantine`.

    The trials are split into `loads` batches by start time. Each forecast is stored as a single
    row, so all months of a zip always come from the same forecast.
    """
    spark = forecasts.sparkSession
    version_cols = ["started_at", "forecast_id"]
    serving = StoredTable(spark, f"{output}/serving", _SERVING_COLUMNS, ["zip"])
    quarantine = StoredTable(
        spark, f"{output}/quarantine", _UNPUBLISHED_COLUMNS, ["forecast_id"]
    )

    def load_trials() -> int:
        trial_batches = split_by_time_range(trials, "started_at", loads)
        for batch in trial_batches:
            valid_forecasts = validate_forecasts(forecasts, batch, timeline).filter(
                F.isnull("reason")
            )
            serving.put_newer(
                get_latest_per_key(
                    valid_forecasts.drop("reason"), ["zip"], version_cols
                ),
                version_cols,
            )
        return len(trial_batches)

    invalid_forecasts = validate_forecasts(forecasts, trials, timeline).filter(
        F.isnotnull("reason")
    )
    load_count, _ = run_concurrently(
        spark, load_trials, lambda: quarantine.put(invalid_forecasts)
    )
    monthly_forecasts = quantile_months(serving.read(), "zip", "trial_id").select(
        "zip", forecast_date(timeline).alias("month_of"), "trial_id", *QUANTILES
    )
    return finish_job(
        monthly_forecasts, output, serving=serving.folder, loads=load_count
    )
