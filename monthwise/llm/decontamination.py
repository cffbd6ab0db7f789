"""Detect and drop documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.core.execution import new_work_dir
from monthwise.core.frames import join_large
from monthwise.llm.corpus import exclude_documents
from monthwise.llm.positional_index import PositionalIndex

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of an array of spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        new_words = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["words"] + new_words).alias("words"), max_end.alias("reach")
        )

    initial = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(F.sort_array(spans), initial, add_span)["words"]


def compute_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `contaminated` for each indexed row.

    `n_hit` counts the words covered by benchmark phrase matches (see `PositionalIndex.search`).
    A document is contaminated if `n_hit` is nonzero and at least `percent` percent of `n_words`.
    `item_ids` lists the distinct matching items, sorted as strings. Items with a null id count
    towards `n_hit` but are not listed. Null text has no words; an empty benchmark matches nothing.
    """
    matches = index.search(benchmark, window, slop).groupBy("segment", "slot")
    hits = matches.agg(
        _count_covered_words(F.collect_set(F.struct("start", "end"))).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    n_hit = F.zeroifnull("n_hit").cast("bigint")
    return join_large(index.documents(), hits, ["segment", "slot"], "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop documents flagged by `compute_contamination` with `options`, preserving all columns.

    Rows that share an id are dropped together, and rows with a null id are kept.
    """
    index = PositionalIndex.build(docs, new_work_dir(docs.sparkSession, "index"))
    return exclude_documents(
        docs, compute_contamination(index, benchmark, **options).filter("contaminated")
    )
