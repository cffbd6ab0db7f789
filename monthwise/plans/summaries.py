"""Jobs that write panel summaries for downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import checkpoint
from monthwise.models.price_index import compute_state_index
from monthwise.operators.categories import compare_indexes, train_and_full_index
from monthwise.operators.datasets import summarize_labels
from monthwise.operators.sketches import estimate_distinct_series, build_series_sketches
from monthwise.plans.job import JobResult, finish_job, log
from monthwise.settings import PANEL, TIMELINE, Timeline
from monthwise.sources.sinks import write_and_read_back


def build_category_index(
    panel: DataFrame, output_dir: str, timeline: Timeline = TIMELINE
) -> JobResult:
    """Save the training index of states and cities to `index`, for use with `CategoryIndex.load`.

    The result compares it with an index fitted on all rows.
    """
    label_summary = checkpoint(summarize_labels(panel, timeline))
    train_index, full_index = train_and_full_index(label_summary, PANEL.categories)
    index_dir = f"{output_dir}/index"
    train_index.save(index_dir)
    return finish_job(
        compare_indexes(label_summary, train_index, full_index),
        output_dir,
        index=index_dir,
        labels=train_index.sizes,
    )


def sketch_series(panel: DataFrame, output_dir: str) -> JobResult:
    """Write zip sketches per state and year to `sketches`, and estimate distinct counts from them."""
    sketches = write_and_read_back(build_series_sketches(panel), output_dir, "sketches")
    return finish_job(
        estimate_distinct_series(sketches),
        output_dir,
        sketches=f"{output_dir}/sketches",
    )


def fit_state_index(
    panel: DataFrame,
    output_dir: str,
    timeline: Timeline = TIMELINE,
    tolerance: float = 1e-8,
) -> JobResult:
    """Write each state's constant-mix price index to `index`, and report whether the fit converged."""
    index = write_and_read_back(
        compute_state_index(panel, timeline), output_dir, "index"
    )
    max_residual = index.select(F.zeroifnull(F.max("residual"))).first()[0]
    converged = max_residual <= tolerance
    if not converged:
        log.warning(
            "the index is off its least-squares solution by up to %g", max_residual
        )
    return finish_job(
        index.drop("residual"),
        output_dir,
        converged=converged,
        largest_residual=max_residual,
    )
