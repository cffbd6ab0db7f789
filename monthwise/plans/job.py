"""The result type and reporting shared by all jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from monthwise.sources.storage import write_document

log = logging.getLogger("monthwise")


@dataclass(frozen=True)
class JobResult:
    """A job's main output DataFrame and its reported metrics."""

    rows: DataFrame
    report: dict[str, Any]


def finish_job(rows: DataFrame, output: str, /, **report: Any) -> JobResult:
    """Write the report to report.json in the output directory, log it and return the job result."""
    write_document(rows.sparkSession, f"{output}/report.json", report)
    log.info("wrote %s: %s", output, report)
    return JobResult(rows, report)
