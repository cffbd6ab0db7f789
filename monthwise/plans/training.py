"""Jobs that train forecasting models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from monthwise.core.execution import run_concurrently
from monthwise.core.skew import checkpoint_and_measure
from monthwise.models import forecaster
from monthwise.models.registry import FAMILIES, save_model
from monthwise.plans.job import JobResult, finish_job, log
from monthwise.settings import QUANTILES, TIMELINE, Timeline
from monthwise.sources.sinks import write_and_read_back


def train_forecaster(
    records: DataFrame,
    output_dir: str,
    family: str = "ridge",
    settings: Mapping[str, float] | None = None,
    timeline: Timeline = TIMELINE,
) -> JobResult:
    """Fit one model on the training records, save it to `model`, and forecast every series.

    Test records are used only for evaluation metrics. Unused training records are listed in `unfit`.
    """
    spark = records.sparkSession
    model_family = FAMILIES[family]
    hyperparams = model_family.settings(**(settings or {}))
    series = forecaster.training_series(records, timeline)
    model, unused_count = run_concurrently(
        spark,
        lambda: model_family.fit(series.frame, hyperparams, timeline),
        lambda: write_and_read_back(
            forecaster.unfit_records(records, series.frame), output_dir, "unfit"
        ).count(),
    )
    if unused_count:
        log.warning(
            "%d train records were not used; see %s/unfit", unused_count, output_dir
        )
    model_dir = save_model(spark, model, f"{output_dir}/model")
    holdout_scores = checkpoint_and_measure(
        forecaster.score_holdout(series.frame, model), **forecaster.holdout_metrics()
    )
    return finish_job(
        holdout_scores.frame.select("zip", "step", *QUANTILES),
        output_dir,
        model=model_dir,
        series=series.rows,
        unfit_records=unused_count,
        **{f"test_{name}": value for name, value in holdout_scores.metrics.items()},
        **model.training,
    )


def fit_and_save(
    records: DataFrame,
    model_dir: str,
    family: str = "ridge",
    timeline: Timeline = TIMELINE,
) -> str:
    """Fit a model with default hyperparameters and save it, skipping evaluation."""
    model_family = FAMILIES[family]
    series = forecaster.training_series(records, timeline)
    model = model_family.fit(series.frame, model_family.settings(), timeline)
    return save_model(records.sparkSession, model, model_dir)
