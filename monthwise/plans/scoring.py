"""Jobs that write prediction records and compare them with actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import run_concurrently
from monthwise.core.frames import repartition_small_scan
from monthwise.core.skew import checkpoint_and_measure
from monthwise.models import forecaster
from monthwise.models.registry import load_model
from monthwise.operators import predictions
from monthwise.operators.baseline import score_records
from monthwise.plans.job import JobResult, finish_job, log
from monthwise.settings import TIMELINE, Timeline
from monthwise.sources.sinks import write_csv, write_json_lines, write_parquet


def write_predictions(
    scores: DataFrame, output_dir: str, num_files: int | None = None
) -> JobResult:
    """Write a model's scores to `predictions` as JSON Lines.

    Records with no non-null median forecast are also listed in `unscored`.
    """
    is_unscored = F.array_max("p50").isNull()
    scored = checkpoint_and_measure(scores, unscored=F.count_if(is_unscored))
    records = predictions.prediction_records(scored.frame)
    unscored_records = scored.frame.filter(is_unscored).select("record_id", "zip")
    path, _ = run_concurrently(
        scores.sparkSession,
        lambda: write_json_lines(records, output_dir, "predictions", num_files),
        lambda: write_parquet(unscored_records, output_dir, "unscored"),
    )
    if unscored_count := scored.metrics["unscored"]:
        log.warning("%d of %d records got no forecast", unscored_count, scored.rows)
    return finish_job(
        scored.frame,
        output_dir,
        predictions=path,
        records=scored.rows,
        unscored=unscored_count,
    )


def score_with_baseline(
    records: DataFrame,
    output_dir: str,
    timeline: Timeline = TIMELINE,
    num_files: int | None = None,
) -> JobResult:
    """Score every record with the seasonal baseline, passing through its zip."""
    targets = repartition_small_scan(records.drop("cat", "dynamic_feat"))
    return write_predictions(score_records(targets, timeline), output_dir, num_files)


def score_with_model(
    records: DataFrame, model_dir: str, output_dir: str, num_files: int | None = None
) -> JobResult:
    """Score every record with a saved model, passing through its zip and channel.

    Records with no positive value in the context window get null forecast arrays.
    """
    model = load_model(records.sparkSession, model_dir)
    series = forecaster.model_inputs(repartition_small_scan(records))
    scores = forecaster.score(series, model, ["record_id", "zip", "channel"])
    return write_predictions(scores, output_dir, num_files)


def compare_with_actuals(
    lines: DataFrame,
    panel: DataFrame,
    output_dir: str,
    timeline: Timeline = TIMELINE,
    suffix: str = predictions.OUTPUT_SUFFIX,
    num_files: int | None = None,
) -> JobResult:
    """Join median forecasts to the panel and write the result to `comparison` as CSV.

    Forecasts are read only from files whose name ends in `suffix`. Lines without a valid forecast
    are written to `quarantine`.
    """
    parsed = checkpoint_and_measure(
        predictions.classify_lines(lines, suffix), unusable=F.count("reason")
    )
    medians = parsed.narrowed(
        predictions.filter_valid_lines(parsed.frame).select("zip", "median")
    )
    comparison = predictions.attach_predictions(panel, medians, timeline)
    path, _ = run_concurrently(
        panel.sparkSession,
        lambda: write_csv(comparison, output_dir, "comparison", num_files),
        lambda: write_parquet(
            predictions.unusable_lines(parsed.frame), output_dir, "quarantine"
        ),
    )
    invalid_line_count = parsed.metrics["unusable"]
    return finish_job(
        comparison,
        output_dir,
        comparison=path,
        prediction_records=parsed.rows - invalid_line_count,
        unusable_lines=invalid_line_count,
    )
