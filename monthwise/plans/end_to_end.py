"""End-to-end pipeline from the wide table to the comparison of baseline forecasts with actuals.

Each stage reads only files written by upstream stages. It validates them against their manifest,
reads them with an explicit schema, and fails on the first malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import checkpoint
from monthwise.core.frames import content_digest, join_large
from monthwise.core.skew import checkpoint_and_measure
from monthwise.functions.metrics import rmse
from monthwise.operators import predictions
from monthwise.operators.baseline import step_date, with_steps
from monthwise.operators.calendar import with_holiday_count
from monthwise.operators.series import build_series_for_all_zips
from monthwise.plans.datasets import build_aligned_datasets, verify_alignment
from monthwise.plans.job import JobResult, finish_job
from monthwise.plans.preparation import prepare_panel
from monthwise.plans.scoring import score_with_baseline
from monthwise.plans.stages import Manifest, Stages
from monthwise.settings import TIMELINE, Timeline
from monthwise.sources.files import RECORD_SCHEMA, read_csv
from monthwise.sources.sinks import write_csv
from monthwise.sources.tables import TABLE_COLUMNS

_COMPARISON_COLUMNS = {
    "zip": "string",
    "month_of": "date",
    "actual": "double",
    "cnt_holidays": "int",
    "predicted": "double",
}


def _check_count(valid_count: int, written: int, label: str) -> None:
    if valid_count != written:
        raise ValueError(
            f"found {valid_count} sound {label}, but {written} were written"
        )


def _read_panel(stages: Stages) -> DataFrame:
    path = f"{stages.folder_of('prepared')}/panel"
    return read_csv(stages.spark, path, TABLE_COLUMNS["zip_months"], multiline=True)


def _read_batch(stages: Stages, timeline: Timeline) -> DataFrame:
    path = f"{stages.folder_of('datasets')}/batch"
    batch = checkpoint(
        stages.spark.read.json(path, RECORD_SCHEMA, mode="FAILFAST")
        .withColumnRenamed("start", "start_month")
        .withColumn("record_id", F.monotonically_increasing_id())
    )
    counts = verify_alignment({"batch": batch}, timeline)
    _check_count(
        counts["batch"],
        stages.manifests["datasets"]["records"]["batch"],
        "batch records",
    )
    return batch


def _read_medians(stages: Stages) -> DataFrame:
    lines = stages.spark.read.text(f"{stages.folder_of('scored')}/predictions").select(
        "_metadata.file_name", F.col("value").alias("line")
    )
    parsed = predictions.parse_medians(lines, suffix=".json")
    medians = checkpoint_and_measure(
        parsed.filter(F.isnull("reason")).select("zip", "median")
    )
    _check_count(
        medians.rows, stages.manifests["scored"]["records"], "prediction records"
    )
    return medians.frame


def _write_comparison(
    stages: Stages, holidays: DataFrame, timeline: Timeline
) -> Manifest:
    """Write the actual and predicted values for each zip and month of the forecast horizon."""
    month = F.col("step") + timeline.last_train
    error = F.col("predicted") - F.col("actual")
    rows = (
        build_series_for_all_zips(
            _read_panel(stages), timeline.first_forecast, timeline.last_forecast
        )
        .transform(join_large, _read_medians(stages), "zip", "left")
        .transform(with_steps, timeline)
        .withColumns(
            {"month": month, "actual": F.get("target", month - F.col("start"))}
        )
        .transform(with_holiday_count, holidays, null_without="actual")
        .withColumn("month_of", step_date(timeline))
        .withColumn("predicted", F.try_element_at("median", "step"))
        .select(*_COMPARISON_COLUMNS)
    )
    comparison = checkpoint_and_measure(
        rows, test_pairs=F.count(error), test_rmse=rmse(error)
    )
    write_csv(comparison.frame, f"{stages.output}/compared", "comparison")
    return comparison.metrics


def run_all_stages(
    wide: DataFrame,
    holidays: DataFrame,
    output: str,
    timeline: Timeline = TIMELINE,
    resume: bool = True,
) -> JobResult:
    """Run the `prepared`, `datasets`, `scored` and `compared` stages and report the test RMSE.

    A run resumes from the first incomplete stage. Any change to the timeline or the input data
    triggers a full rerun.
    """
    input_fingerprint = f"{timeline} {content_digest(wide, holidays)}"
    stages = Stages(wide.sparkSession, output, input_fingerprint, resume)

    def prepare() -> Manifest:
        return prepare_panel(wide, holidays, f"{output}/prepared").report

    def build_datasets() -> Manifest:
        panel = checkpoint(_read_panel(stages).drop("cnt_holidays"))
        return build_aligned_datasets(
            panel, holidays, f"{output}/datasets", timeline
        ).report

    def score() -> Manifest:
        batch = _read_batch(stages, timeline)
        return score_with_baseline(batch, f"{output}/scored", timeline).report

    stages.run("prepared", prepare)
    stages.run("datasets", build_datasets)
    stages.run("scored", score)
    metrics = stages.run(
        "compared", lambda: _write_comparison(stages, holidays, timeline)
    )
    path = f"{stages.folder_of('compared')}/comparison"
    return finish_job(
        read_csv(stages.spark, path, _COMPARISON_COLUMNS, multiline=True),
        output,
        comparison=path,
        stages_run=stages.ran,
        test_pairs=metrics["test_pairs"],
        test_rmse=metrics["test_rmse"],
    )
