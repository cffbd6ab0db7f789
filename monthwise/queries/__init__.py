"""Predefined queries over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write files use a new subdirectory of `spark.checkpoint.dir`. To choose the output
directory, call the job in `monthwise.plans` or `monthwise.streaming` directly.

Queries expressible in plain SQL have a DuckDB reference implementation in the adjacent
`<NAME>_SQL` constant. It favors clarity over scalability, and tests validate the query against it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from monthwise.queries import (
    baselines,
    datasets,
    markets,
    preparation,
    quality,
    scoring,
    streams,
    trials,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    preparation,
    quality,
    datasets,
    baselines,
    scoring,
    trials,
    markets,
    updates,
    streams,
)


def catalog() -> dict[str, Query]:
    """Return the public query functions defined in the `TOPICS` modules, keyed by name."""
    return {
        name: query
        for module in TOPICS
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
